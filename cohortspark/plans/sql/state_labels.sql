-- (concept, listed name) pairs of programme 1's workflow states.
SELECT DISTINCT cn.concept_id, cn.name
FROM concept_name cn
WHERE cn.concept_id IN (SELECT concept_id FROM workflow_state WHERE program_id = 1)
  AND cn.name IN ('ACTIVO NO PROGRAMA', 'ABANDONO', 'TRANSFERIDO PARA', 'INICIAR', 'OBITOU', 'TRANSFERIDO DE')
