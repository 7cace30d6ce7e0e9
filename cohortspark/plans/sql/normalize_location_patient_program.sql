-- Every enrolment relocated to facility 410.
SELECT patient_program_id, patient_id, program_id, date_enrolled, date_completed,
       CAST(410 AS INTEGER) AS location_id, voided
FROM patient_program
