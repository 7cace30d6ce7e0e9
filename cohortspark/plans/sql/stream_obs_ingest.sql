-- The landed observation table: one row per observation id, whatever the delivery order.
SELECT DISTINCT obs_id, encounter_id, person_id, concept_id, obs_datetime, value_coded, value_datetime,
       value_numeric, value_text, location_id, voided, date_created
FROM obs
