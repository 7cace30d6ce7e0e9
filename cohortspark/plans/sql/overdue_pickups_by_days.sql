-- Patients per facility by days overdue (1-60) for their latest pickup at the end, without an open ART exit.
WITH latest AS (
  SELECT e.location_id, e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id IS NOT NULL
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY 1, 2
), exited AS (
  SELECT DISTINCT pp.location_id, pp.patient_id
  FROM patient_program pp
  JOIN patient p ON p.patient_id = pp.patient_id
  JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2
    AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
    AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
), due AS (
  SELECT l.location_id, l.patient_id, MAX(o.value_datetime) AS due_date
  FROM latest l
  JOIN obs o ON o.person_id = l.patient_id AND o.obs_datetime = l.encounter_datetime
    AND o.location_id = l.location_id
  WHERE o.voided = 0 AND o.concept_id = 5096
    AND date_diff('day', CAST(o.value_datetime AS DATE), DATE '2018-06-20') BETWEEN 1 AND 60
    AND NOT EXISTS (SELECT 1 FROM exited x WHERE x.location_id = l.location_id AND x.patient_id = l.patient_id)
  GROUP BY 1, 2
)
SELECT location_id, CAST(date_diff('day', CAST(due_date AS DATE), DATE '2018-06-20') AS INTEGER) AS days_overdue,
       COUNT(*) AS n
FROM due GROUP BY 1, 2
