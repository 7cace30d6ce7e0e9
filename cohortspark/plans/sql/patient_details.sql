-- Gender and birthdate of persons who have a patient row.
SELECT person_id, gender, birthdate FROM person
WHERE person_id IN (SELECT patient_id FROM patient)
