-- Live visits with their live answers, and visits without any.
WITH answers AS (
  SELECT DISTINCT obs_id, encounter_id, concept_id FROM obs WHERE voided = 0
)
SELECT e.encounter_id, e.patient_id, e.encounter_type, e.encounter_datetime, a.obs_id, a.concept_id
FROM encounter e LEFT JOIN answers a ON a.encounter_id = e.encounter_id
WHERE e.voided = 0
