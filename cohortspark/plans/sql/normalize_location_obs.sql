-- Every observation row relocated to facility 410, repeated rows kept.
SELECT obs_id, encounter_id, person_id, concept_id, CAST(410 AS INTEGER) AS location_id, voided FROM obs
