-- Every state of every programme-1 enrolment with its workflow state's concept, nothing filtered.
SELECT pp.patient_program_id, pp.patient_id, pp.program_id, ps.patient_state_id, ps.state, ws.concept_id,
       pp.date_enrolled, pp.date_completed, ps.start_date, pp.location_id, ps.end_date, ws.program_workflow_id
FROM patient_state ps
JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id AND pp.program_id = 1
JOIN workflow_state ws ON ws.program_workflow_state_id = ps.state
