-- Groups of two or more live home visits with equal patient and time (NULLs group together).
SELECT patient_id, encounter_datetime, COUNT(*) AS n
FROM encounter WHERE voided = 0 AND encounter_type = 21
GROUP BY patient_id, encounter_datetime HAVING COUNT(*) >= 2
