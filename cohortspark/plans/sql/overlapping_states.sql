-- Pairs of live dated states of one enrolment whose [start, end) ranges share a day.
SELECT a.patient_program_id, a.patient_state_id AS first_state_id, b.patient_state_id AS second_state_id
FROM patient_state a JOIN patient_state b
  ON a.patient_program_id = b.patient_program_id AND a.patient_state_id < b.patient_state_id
WHERE a.voided = 0 AND b.voided = 0 AND a.start_date IS NOT NULL AND b.start_date IS NOT NULL
  AND greatest(a.start_date, b.start_date)
      < least(coalesce(a.end_date, DATE '9999-12-31'), coalesce(b.end_date, DATE '9999-12-31'))
