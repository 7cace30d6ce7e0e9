-- Live observations attached to a voided encounter.
SELECT DISTINCT o.obs_id, o.encounter_id, o.person_id, o.concept_id
FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
WHERE o.voided = 0 AND e.voided = 1
