-- Every encounter relocated to facility 410.
SELECT encounter_id, patient_id, encounter_type, encounter_datetime, CAST(410 AS INTEGER) AS location_id,
       visit_id, voided, date_created
FROM encounter
