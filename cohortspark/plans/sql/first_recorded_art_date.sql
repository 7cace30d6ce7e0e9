-- Earliest ART start date (<= end) written on a pickup or follow-up form at 418.
SELECT e.patient_id, MIN(o.value_datetime) AS data_inicio
FROM obs o
JOIN encounter e ON e.encounter_id = o.encounter_id
JOIN patient p ON p.patient_id = e.patient_id
WHERE o.voided = 0 AND e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (18, 6, 9)
  AND e.location_id = 418 AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
  AND o.value_datetime <= TIMESTAMP '2018-06-20 00:00:00'
GROUP BY e.patient_id
