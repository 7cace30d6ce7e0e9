-- Per type: groups of repeated live visits (equal patient and time) and their surplus rows.
SELECT encounter_type, COUNT(*) AS groups, SUM(n - 1) AS surplus FROM (
  SELECT encounter_type, patient_id, encounter_datetime, COUNT(*) AS n
  FROM encounter
  WHERE voided = 0 AND patient_id IS NOT NULL AND encounter_datetime IS NOT NULL
  GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
) GROUP BY encounter_type
