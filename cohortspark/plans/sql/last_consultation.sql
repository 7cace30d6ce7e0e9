-- Latest live follow-up at 418 on or before the end and the next consultation date set at that instant.
WITH latest AS (
  SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (6, 9) AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY e.patient_id
)
SELECT l.patient_id, l.encounter_datetime, MAX(o.value_datetime) AS value_datetime
FROM latest l
JOIN encounter e ON e.patient_id = l.patient_id AND e.encounter_datetime = l.encounter_datetime
  AND e.encounter_type IN (6, 9) AND e.location_id = 418
JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 1410
GROUP BY l.patient_id, l.encounter_datetime
