-- NIDs, compared exactly, on two or more live identifier rows.
SELECT identifier, COUNT(*) AS n
FROM patient_identifier WHERE voided = 0 AND identifier_type = 2
GROUP BY identifier HAVING COUNT(*) >= 2
