-- First live pickup at 418 on or before the end, of live patients.
SELECT e.patient_id, MIN(e.encounter_datetime) AS data_inicio
FROM encounter e
JOIN patient p ON p.patient_id = e.patient_id
WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id = 418
  AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
GROUP BY e.patient_id
