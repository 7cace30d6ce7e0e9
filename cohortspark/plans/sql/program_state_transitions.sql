-- (state, next state) moves within live enrolments, ordered by start date (NULLs last) then id.
WITH ordered AS (
  SELECT pp.program_id, ps.state,
         LEAD(ps.state) OVER (PARTITION BY ps.patient_program_id
                              ORDER BY ps.start_date NULLS LAST, ps.patient_state_id) AS next_state
  FROM patient_state ps JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id
  WHERE ps.voided = 0 AND pp.voided = 0
)
SELECT program_id, state AS from_state, next_state AS to_state, COUNT(*) AS n
FROM ordered WHERE next_state IS NOT NULL
GROUP BY 1, 2, 3
