-- Latest pickup at 418 (<= end) whose due date is at most 28 days before the end, without an open exit.
WITH latest AS (
  SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY e.patient_id
), due AS (
  SELECT l.patient_id, l.encounter_datetime, MAX(o.value_datetime) AS due_date
  FROM latest l
  JOIN encounter e ON e.patient_id = l.patient_id AND e.encounter_datetime = l.encounter_datetime
    AND e.encounter_type = 18 AND e.location_id = 418
  JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  GROUP BY l.patient_id, l.encounter_datetime
), exited AS (
  SELECT DISTINCT pp.patient_id
  FROM patient_program pp
  JOIN patient p ON p.patient_id = pp.patient_id
  JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
    AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
    AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
)
SELECT patient_id, encounter_datetime AS last_pickup, due_date
FROM due
WHERE due_date IS NOT NULL
  AND date_diff('day', CAST(due_date AS DATE), DATE '2018-06-20') <= 28
  AND patient_id NOT IN (SELECT patient_id FROM exited)
