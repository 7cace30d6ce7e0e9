-- Normalised NIDs held by two or more distinct live patients' rows.
SELECT upper(replace(trim(identifier), '-', '/')) AS nid, COUNT(DISTINCT patient_id) AS patients, COUNT(*) AS rows
FROM patient_identifier
WHERE voided = 0 AND identifier_type = 2
GROUP BY 1
HAVING COUNT(DISTINCT patient_id) >= 2
