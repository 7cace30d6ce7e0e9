-- Live dated, located encounters per facility and year, and those entered more than 30 days late.
SELECT location_id, CAST(year(encounter_datetime) AS INTEGER) AS year, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(encounter_datetime AS DATE), CAST(date_created AS DATE)) > 30) AS late
FROM encounter
WHERE voided = 0 AND encounter_datetime IS NOT NULL AND location_id IS NOT NULL
GROUP BY 1, 2
