-- Live pickups that repeat a lower-id live pickup of the same patient and time, with that lowest id.
WITH pickups AS (
  SELECT encounter_id, patient_id, encounter_datetime,
         MIN(encounter_id) OVER (PARTITION BY patient_id, encounter_datetime) AS first_encounter_id
  FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND patient_id IS NOT NULL AND encounter_datetime IS NOT NULL
)
SELECT encounter_id, patient_id, encounter_datetime, first_encounter_id
FROM pickups WHERE encounter_id <> first_encounter_id
