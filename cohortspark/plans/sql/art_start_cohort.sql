-- Earliest of four kinds of ART evidence at 418, kept when it lies in the period.
WITH evidence AS (
  SELECT e.patient_id, e.encounter_datetime AS d
  FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 1255 AND o.value_coded = 1256)
  UNION ALL
  SELECT e.patient_id, o.value_datetime
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  WHERE o.voided = 0 AND e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT patient_id, date_enrolled FROM patient_program
  WHERE voided = 0 AND program_id = 2 AND location_id = 418
    AND date_enrolled <= TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT patient_id, encounter_datetime FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND location_id = 418
    AND encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
)
SELECT ev.patient_id, MIN(ev.d) AS data_inicio
FROM evidence ev JOIN patient p ON p.patient_id = ev.patient_id AND p.voided = 0
GROUP BY ev.patient_id
HAVING MIN(ev.d) BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
