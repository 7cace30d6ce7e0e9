-- Observation rows failing a check, one row per distinct (obs, failed check).
SELECT DISTINCT obs_id, 'no_answer' AS reason FROM obs
WHERE (concept_id IN (5096, 1410, 1190, 1600) AND value_datetime IS NULL)
   OR (concept_id IN (1255, 1982, 6263, 6309) AND value_coded IS NULL)
   OR (concept_id IN (5573, 5089, 1279) AND value_numeric IS NULL)
UNION
SELECT DISTINCT obs_id, 'date_out_of_range' FROM obs
WHERE CAST(value_datetime AS DATE) < DATE '1901-01-01' OR CAST(value_datetime AS DATE) > DATE '2100-12-31'
UNION
SELECT DISTINCT o.obs_id, 'orphan' FROM obs o
WHERE o.encounter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM encounter e WHERE e.encounter_id = o.encounter_id)
UNION
SELECT DISTINCT o.obs_id, 'person_mismatch' FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
WHERE e.patient_id <> o.person_id
