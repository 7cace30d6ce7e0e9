-- One row per (patient, label) of programme-1 states, from the group's earliest state.
WITH labels AS (
  SELECT DISTINCT cn.concept_id, cn.name
  FROM concept_name cn
  WHERE cn.concept_id IN (SELECT concept_id FROM workflow_state WHERE program_id = 1)
    AND cn.name IN ('ACTIVO NO PROGRAMA', 'ABANDONO', 'TRANSFERIDO PARA', 'INICIAR', 'OBITOU', 'TRANSFERIDO DE')
), hist AS (
  SELECT pp.patient_program_id, pp.patient_id, ps.state, ws.concept_id, pp.date_enrolled, pp.date_completed,
         ps.start_date, ps.end_date, ps.patient_state_id, l.concept_id AS label_concept_id, l.name
  FROM patient_state ps
  JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id AND pp.program_id = 1
  JOIN workflow_state ws ON ws.program_workflow_state_id = ps.state
  LEFT JOIN labels l ON l.concept_id = ws.concept_id
), ordered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, label_concept_id, name
                               ORDER BY start_date NULLS LAST, patient_state_id) AS rn
  FROM hist
)
SELECT patient_program_id, patient_id, state, concept_id, date_enrolled, date_completed, start_date, end_date,
       label_concept_id, name
FROM ordered WHERE rn = 1
