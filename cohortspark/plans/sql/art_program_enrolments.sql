-- Live ART enrolments at facility 418 dated on or before 2018-06-20, of live patients.
SELECT pp.patient_program_id, pp.patient_id, pp.date_enrolled
FROM patient_program pp
JOIN patient p ON p.patient_id = pp.patient_id
WHERE pp.voided = 0 AND p.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
  AND pp.date_enrolled <= TIMESTAMP '2018-06-20 00:00:00'
