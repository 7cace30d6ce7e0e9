-- Patients on ART on 2018-06-20 at each facility, in all combinations of facility, sex and age band.
WITH latest AS (
  SELECT e.patient_id, e.location_id, MAX(e.encounter_datetime) AS taken
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id IS NOT NULL
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY e.patient_id, e.location_id
), due AS (
  SELECT l.patient_id, l.location_id, MAX(o.value_datetime) AS due_date
  FROM latest l
  JOIN encounter e ON e.patient_id = l.patient_id AND e.encounter_datetime = l.taken AND e.location_id = l.location_id
    AND e.encounter_type = 18
  JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  GROUP BY l.patient_id, l.location_id
), exited AS (
  SELECT DISTINCT pp.patient_id, pp.location_id
  FROM patient_program pp JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
    AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
), person_group AS (
  SELECT person_id, CASE WHEN upper(gender) IN ('F', 'M') THEN upper(gender) ELSE 'U' END AS sex,
    CASE WHEN birthdate IS NULL OR birthdate = DATE '1900-01-01' OR birthdate > DATE '2018-06-20' THEN 'unknown'
      WHEN date_sub('year', birthdate, DATE '2018-06-20') >= 65 THEN '65+'
      ELSE (date_sub('year', birthdate, DATE '2018-06-20') // 5 * 5) || '-' || (date_sub('year', birthdate, DATE '2018-06-20') // 5 * 5 + 4)
    END AS age_band
  FROM person
)
SELECT d.location_id, COALESCE(g.sex, 'U') AS sex, COALESCE(g.age_band, 'unknown') AS age_band,
  COUNT(DISTINCT d.patient_id) AS patients
FROM due d
LEFT JOIN person_group g ON g.person_id = d.patient_id
WHERE date_diff('day', CAST(d.due_date AS DATE), DATE '2018-06-20') <= 28
  AND NOT EXISTS (SELECT 1 FROM exited x WHERE x.patient_id = d.patient_id AND x.location_id = d.location_id)
GROUP BY CUBE (d.location_id, COALESCE(g.sex, 'U'), COALESCE(g.age_band, 'unknown'))
HAVING COUNT(DISTINCT d.patient_id) > 0
