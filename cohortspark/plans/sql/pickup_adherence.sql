-- Per dated live pickup with a due date: the next later pickup anywhere and the days late.
WITH pickups AS (
  SELECT encounter_id, patient_id, encounter_datetime FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND encounter_datetime IS NOT NULL
), due AS (
  SELECT p.encounter_id, p.patient_id, p.encounter_datetime, MAX(o.value_datetime) AS due_date
  FROM pickups p JOIN obs o ON o.encounter_id = p.encounter_id
  WHERE o.voided = 0 AND o.concept_id = 5096 AND o.value_datetime IS NOT NULL
  GROUP BY 1, 2, 3
), linked AS (
  SELECT d.*, (SELECT MIN(q.encounter_datetime) FROM pickups q
               WHERE q.patient_id = d.patient_id AND q.encounter_datetime > d.encounter_datetime) AS next_pickup
  FROM due d
)
SELECT encounter_id, patient_id, encounter_datetime, due_date, next_pickup,
       CAST(date_diff('day', CAST(due_date AS DATE), CAST(next_pickup AS DATE)) AS INTEGER) AS days_late
FROM linked
