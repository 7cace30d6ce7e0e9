-- The 100 patients with most live encounters, ranked by count then id.
SELECT CAST(rank AS INTEGER) AS rank, patient_id, n FROM (
  SELECT patient_id, COUNT(*) AS n, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, patient_id) AS rank
  FROM encounter WHERE voided = 0 AND patient_id IS NOT NULL GROUP BY patient_id
) WHERE rank <= 100
