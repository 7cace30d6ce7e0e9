-- Days from entering care at 418 to the earliest ART evidence there, both on or before 2020-01-01.
WITH care AS (
  SELECT patient_id, MIN(d) AS care_date FROM (
    SELECT patient_id, encounter_datetime AS d FROM encounter
    WHERE voided = 0 AND encounter_type IN (5, 7) AND location_id = 418
      AND encounter_datetime <= TIMESTAMP '2020-01-01 00:00:00'
    UNION ALL
    SELECT patient_id, date_enrolled FROM patient_program
    WHERE voided = 0 AND program_id = 1 AND location_id = 418
      AND date_enrolled <= TIMESTAMP '2020-01-01 00:00:00'
  ) GROUP BY patient_id
), evidence AS (
  SELECT e.patient_id, e.encounter_datetime AS d
  FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2020-01-01 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 1255 AND o.value_coded = 1256)
  UNION ALL
  SELECT e.patient_id, o.value_datetime
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  WHERE o.voided = 0 AND e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2020-01-01 00:00:00'
  UNION ALL
  SELECT patient_id, date_enrolled FROM patient_program
  WHERE voided = 0 AND program_id = 2 AND location_id = 418
    AND date_enrolled <= TIMESTAMP '2020-01-01 00:00:00'
  UNION ALL
  SELECT patient_id, encounter_datetime FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND location_id = 418
    AND encounter_datetime <= TIMESTAMP '2020-01-01 00:00:00'
), art AS (
  SELECT patient_id, MIN(d) AS art_date FROM evidence GROUP BY patient_id
)
SELECT c.patient_id, c.care_date, a.art_date,
       CAST(date_diff('day', CAST(c.care_date AS DATE), CAST(a.art_date AS DATE)) AS INTEGER) AS days
FROM care c JOIN art a ON a.patient_id = c.patient_id
JOIN patient p ON p.patient_id = c.patient_id AND p.voided = 0
