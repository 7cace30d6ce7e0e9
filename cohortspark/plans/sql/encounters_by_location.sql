-- Encounter rows per location, NULL and voided included.
SELECT location_id, COUNT(*) AS n FROM encounter GROUP BY location_id
