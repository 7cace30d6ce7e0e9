-- New voided flag of every encounter: a live home visit is voided when a higher id shares its patient and time.
SELECT e.encounter_id,
  CASE WHEN e.voided = 0 AND e.encounter_type = 21 AND e.patient_id IS NOT NULL AND e.encounter_datetime IS NOT NULL
        AND EXISTS (SELECT 1 FROM encounter x WHERE x.voided = 0 AND x.encounter_type = 21
                    AND x.patient_id = e.patient_id AND x.encounter_datetime = e.encounter_datetime
                    AND x.encounter_id > e.encounter_id)
       THEN 1 ELSE e.voided END AS voided
FROM encounter e
