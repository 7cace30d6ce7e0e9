-- Rows of every absorbed id, in clusters of patients that share an NID.
WITH RECURSIVE holders AS (
  SELECT DISTINCT patient_id, upper(replace(trim(identifier), '-', '/')) AS nid
  FROM patient_identifier WHERE voided = 0 AND identifier_type = 2
), edges AS (
  SELECT a.patient_id AS a, b.patient_id AS b FROM holders a JOIN holders b ON a.nid = b.nid
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
), clusters AS (
  SELECT a AS patient_id, MIN(b) AS cluster_id FROM reach GROUP BY a HAVING COUNT(DISTINCT b) >= 2
), survivors AS (
  SELECT c.cluster_id, MIN(c.patient_id) AS new_id
  FROM clusters c
  JOIN patient p ON p.patient_id = c.patient_id AND p.voided = 0
  JOIN person n ON n.person_id = c.patient_id AND n.voided = 0
  GROUP BY c.cluster_id
), owned AS (
  SELECT 'person_name' AS "table", person_id AS old_id, person_name_id AS id FROM person_name
  UNION ALL
  SELECT 'person_address' AS "table", person_id AS old_id, person_address_id AS id FROM person_address
  UNION ALL
  SELECT 'person_attribute' AS "table", person_id AS old_id, person_attribute_id AS id FROM person_attribute
  UNION ALL
  SELECT 'patient_identifier' AS "table", patient_id AS old_id, patient_identifier_id AS id FROM patient_identifier
  UNION ALL
  SELECT 'encounter' AS "table", patient_id AS old_id, encounter_id AS id FROM encounter
  UNION ALL
  SELECT 'visit' AS "table", patient_id AS old_id, visit_id AS id FROM visit
  UNION ALL
  SELECT 'obs' AS "table", person_id AS old_id, obs_id AS id FROM obs
  UNION ALL
  SELECT 'patient_program' AS "table", patient_id AS old_id, patient_program_id AS id FROM patient_program
)
SELECT o."table", o.old_id, s.new_id, COUNT(DISTINCT o.id) AS "rows"
FROM owned o JOIN clusters c ON c.patient_id = o.old_id JOIN survivors s ON s.cluster_id = c.cluster_id
WHERE o.old_id <> s.new_id
GROUP BY ALL
