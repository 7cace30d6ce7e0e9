-- Latest pickup at 418 (<= end) whose next-pickup answer, matched by person and time, is 4-11 days overdue.
WITH latest AS (
  SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY e.patient_id
), exited AS (
  SELECT DISTINCT pp.patient_id
  FROM patient_program pp
  JOIN patient p ON p.patient_id = pp.patient_id
  JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
    AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
    AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
)
SELECT l.patient_id, l.encounter_datetime, MAX(o.value_datetime) AS due_date
FROM latest l
JOIN obs o ON o.person_id = l.patient_id AND o.obs_datetime = l.encounter_datetime
WHERE o.voided = 0 AND o.concept_id = 5096 AND o.location_id = 418
  AND date_diff('day', CAST(o.value_datetime AS DATE), DATE '2018-06-20') BETWEEN 4 AND 11
  AND NOT EXISTS (SELECT 1 FROM exited x WHERE x.patient_id = l.patient_id)
GROUP BY l.patient_id, l.encounter_datetime
