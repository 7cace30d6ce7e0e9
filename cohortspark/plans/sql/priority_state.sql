-- Best-ranked labelled pre-ART state per patient, abandonment and 'INICIAR' left out.
WITH labels AS (
  SELECT DISTINCT cn.concept_id, cn.name
  FROM concept_name cn
  WHERE cn.concept_id IN (SELECT concept_id FROM workflow_state WHERE program_id = 1)
    AND cn.name IN ('ACTIVO NO PROGRAMA', 'ABANDONO', 'TRANSFERIDO PARA', 'OBITOU', 'TRANSFERIDO DE')
), ranked AS (
  SELECT pp.patient_id, l.concept_id AS label_concept_id, l.name,
         CASE l.name WHEN 'TRANSFERIDO DE' THEN 1 WHEN 'OBITOU' THEN 2
                     WHEN 'TRANSFERIDO PARA' THEN 3 WHEN 'ACTIVO NO PROGRAMA' THEN 4 END AS r
  FROM patient_state ps
  JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id AND pp.program_id = 1
  JOIN workflow_state ws ON ws.program_workflow_state_id = ps.state
  JOIN labels l ON l.concept_id = ws.concept_id
  WHERE l.name <> 'ABANDONO'
)
SELECT patient_id, label_concept_id, name
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY r, label_concept_id) AS rn FROM ranked)
WHERE rn = 1
