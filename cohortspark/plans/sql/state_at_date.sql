-- Live states of live enrolments in force on 2018-06-20.
SELECT pp.patient_program_id, pp.patient_id, pp.program_id, ps.patient_state_id, ps.state, ps.start_date
FROM patient_state ps JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id
WHERE ps.voided = 0 AND pp.voided = 0 AND ps.start_date <= DATE '2018-06-20'
  AND (ps.end_date IS NULL OR ps.end_date > DATE '2018-06-20')
