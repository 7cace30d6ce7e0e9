-- Patients joined through shared normalised NIDs, by transitive closure.
WITH RECURSIVE holders AS (
  SELECT DISTINCT patient_id, upper(replace(trim(identifier), '-', '/')) AS nid
  FROM patient_identifier WHERE voided = 0 AND identifier_type = 2
), edges AS (
  SELECT a.patient_id AS a, b.patient_id AS b FROM holders a JOIN holders b ON a.nid = b.nid
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
)
SELECT a AS patient_id, MIN(b) AS cluster_id, COUNT(DISTINCT b) AS size
FROM reach GROUP BY a HAVING COUNT(DISTINCT b) >= 2
