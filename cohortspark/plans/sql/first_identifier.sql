-- The live identifier with the lowest id per patient, of any type.
SELECT i.patient_identifier_id, i.patient_id, i.identifier, i.identifier_type
FROM patient_identifier i
JOIN (SELECT patient_id, MIN(patient_identifier_id) AS id FROM patient_identifier WHERE voided = 0 GROUP BY patient_id) m
  ON m.patient_id = i.patient_id AND m.id = i.patient_identifier_id
