-- SIM/NAO flags for the pre-ART start cohort at 212.
WITH cohort AS (
  SELECT e.patient_id
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 32 AND e.location_id = 212
    AND e.encounter_datetime <= TIMESTAMP '2018-12-20 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 6263 AND o.value_coded IN (6259, 6260))
  GROUP BY e.patient_id
  HAVING MIN(e.encounter_datetime) BETWEEN TIMESTAMP '2010-09-21 00:00:00' AND TIMESTAMP '2018-12-20 00:00:00'
), enrolled AS (
  SELECT pp.patient_id, pp.program_id
  FROM patient_program pp JOIN patient p ON p.patient_id = pp.patient_id
  WHERE pp.voided = 0 AND p.voided = 0 AND pp.location_id = 212
    AND pp.date_enrolled <= TIMESTAMP '2018-12-20 00:00:00'
), started AS (
  SELECT e.patient_id
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  JOIN patient p ON p.patient_id = e.patient_id
  WHERE o.voided = 0 AND e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (18, 6, 9)
    AND e.location_id = 212 AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2018-12-20 00:00:00'
)
SELECT c.patient_id,
  CASE WHEN EXISTS (SELECT 1 FROM enrolled x WHERE x.patient_id = c.patient_id AND x.program_id = 1) THEN 'SIM' ELSE 'NAO' END AS registado_progr_pre_tarv,
  CASE WHEN EXISTS (SELECT 1 FROM enrolled x WHERE x.patient_id = c.patient_id AND x.program_id = 2) THEN 'SIM' ELSE 'NAO' END AS registado_progr_tarv,
  CASE WHEN EXISTS (SELECT 1 FROM started x WHERE x.patient_id = c.patient_id) THEN 'SIM' ELSE 'NAO' END AS iniciou_tarv
FROM cohort c
