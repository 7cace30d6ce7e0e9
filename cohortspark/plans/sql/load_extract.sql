-- Rows of each landed table: every source row, repeats included.
SELECT 'person' AS "table", COUNT(*) AS rows FROM person
UNION ALL SELECT 'patient', COUNT(*) FROM patient
UNION ALL SELECT 'person_name', COUNT(*) FROM person_name
UNION ALL SELECT 'person_address', COUNT(*) FROM person_address
UNION ALL SELECT 'person_attribute', COUNT(*) FROM person_attribute
UNION ALL SELECT 'patient_identifier', COUNT(*) FROM patient_identifier
UNION ALL SELECT 'encounter', COUNT(*) FROM encounter
UNION ALL SELECT 'obs', COUNT(*) FROM obs
UNION ALL SELECT 'patient_program', COUNT(*) FROM patient_program
UNION ALL SELECT 'patient_state', COUNT(*) FROM patient_state
UNION ALL SELECT 'workflow_state', COUNT(*) FROM workflow_state
UNION ALL SELECT 'concept_name', COUNT(*) FROM concept_name
