-- Encounter rows failing a check, one row per failed check.
SELECT encounter_id, 'null_time' AS reason FROM encounter WHERE encounter_datetime IS NULL
UNION ALL
SELECT encounter_id, 'null_location' FROM encounter WHERE location_id IS NULL
UNION ALL
SELECT e.encounter_id, 'unknown_patient' FROM encounter e
WHERE NOT EXISTS (SELECT 1 FROM patient p WHERE p.patient_id = e.patient_id)
UNION ALL
SELECT encounter_id, 'entered_before_visit' FROM encounter
WHERE CAST(date_created AS DATE) < CAST(encounter_datetime AS DATE)
