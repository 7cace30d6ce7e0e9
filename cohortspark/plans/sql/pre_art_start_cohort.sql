-- First pre-ART book entry (book 1 or 2) at 212 on or before the end, kept when it lies in the period.
SELECT e.patient_id, MIN(e.encounter_datetime) AS data_inicio
FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 32 AND e.location_id = 212
  AND e.encounter_datetime <= TIMESTAMP '2018-12-20 00:00:00'
  AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
              AND o.concept_id = 6263 AND o.value_coded IN (6259, 6260))
GROUP BY e.patient_id
HAVING MIN(e.encounter_datetime) BETWEEN TIMESTAMP '2010-09-21 00:00:00' AND TIMESTAMP '2018-12-20 00:00:00'
