-- Latest visit at 418 with a CD4 count, up to the report end; the last count entered for that time.
SELECT patient_id, encounter_datetime AS cd4_date, value_numeric AS cd4
FROM (
  SELECT e.patient_id, e.encounter_datetime, o.value_numeric,
    ROW_NUMBER() OVER (PARTITION BY e.patient_id ORDER BY e.encounter_datetime DESC, o.obs_id DESC) AS position
  FROM encounter e
  JOIN obs o ON o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND o.voided = 0 AND e.location_id = 418 AND o.concept_id = 5497 AND o.value_numeric IS NOT NULL
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
    AND e.patient_id IN (SELECT patient_id FROM patient WHERE voided = 0)
) WHERE position = 1
