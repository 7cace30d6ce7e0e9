-- ART enrolments at 418 whose transfer-in state starts, at midnight, exactly at enrolment, in the period.
SELECT DISTINCT pp.patient_id
FROM patient_program pp
JOIN patient p ON p.patient_id = pp.patient_id
JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
  AND ps.state = 29 AND CAST(ps.start_date AS TIMESTAMP) = pp.date_enrolled
  AND CAST(ps.start_date AS TIMESTAMP) BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
