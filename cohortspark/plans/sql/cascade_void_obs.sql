-- Observations voided with the pickups and home visits that deduplication voids.
WITH newly_voided AS (
  SELECT e.encounter_id FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type IN (18, 21) AND e.patient_id IS NOT NULL AND e.encounter_datetime IS NOT NULL
    AND EXISTS (SELECT 1 FROM encounter x WHERE x.voided = 0 AND x.encounter_type = e.encounter_type
                AND x.patient_id = e.patient_id AND x.encounter_datetime = e.encounter_datetime
                AND x.encounter_id > e.encounter_id)
)
SELECT DISTINCT o.obs_id, o.encounter_id,
  CASE WHEN o.encounter_id IN (SELECT encounter_id FROM newly_voided) THEN 1 ELSE o.voided END AS voided
FROM obs o
