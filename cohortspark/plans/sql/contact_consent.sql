-- First counselling visit at 418 (<= end) where the patient accepted contact.
SELECT e.patient_id, MIN(e.encounter_datetime) AS data_aceita
FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (34, 35) AND e.location_id = 418
  AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
              AND o.concept_id = 6309 AND o.value_coded = 6307)
GROUP BY e.patient_id
