-- Live dated, located encounters per facility, visit day and type.
SELECT location_id, CAST(encounter_datetime AS DATE) AS visit_date, encounter_type, COUNT(*) AS n
FROM encounter
WHERE voided = 0 AND encounter_datetime IS NOT NULL AND location_id IS NOT NULL
GROUP BY 1, 2, 3
