-- The repaired encounter table: relocated to 410, duplicate pickups and home visits voided.
SELECT e.encounter_id, e.patient_id, e.encounter_type, e.encounter_datetime, CAST(410 AS INTEGER) AS location_id,
  e.visit_id,
  CASE WHEN e.voided = 0 AND e.encounter_type IN (18, 21) AND e.patient_id IS NOT NULL AND e.encounter_datetime IS NOT NULL
        AND EXISTS (SELECT 1 FROM encounter x WHERE x.voided = 0 AND x.encounter_type = e.encounter_type
                    AND x.patient_id = e.patient_id AND x.encounter_datetime = e.encounter_datetime
                    AND x.encounter_id > e.encounter_id)
       THEN 1 ELSE e.voided END AS voided,
  e.date_created
FROM encounter e
