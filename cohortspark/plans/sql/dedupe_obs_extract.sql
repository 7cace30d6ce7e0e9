-- One row per observation id (repeated deliveries are exact copies).
SELECT DISTINCT obs_id, encounter_id, person_id, concept_id, obs_datetime, value_coded, value_datetime,
       value_numeric, value_text, location_id, voided, date_created
FROM obs
