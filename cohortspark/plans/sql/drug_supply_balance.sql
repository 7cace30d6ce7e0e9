-- Days without drugs up to the end: the largest shortfall seen before a pickup or at the end.
WITH pickup AS (
  SELECT e.patient_id, CAST(e.encounter_datetime AS DATE) AS day, e.encounter_id
  FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type = 18 AND e.encounter_datetime < TIMESTAMP '2018-06-20 00:00:00'
    AND e.patient_id IN (SELECT patient_id FROM patient WHERE voided = 0)
), brought AS (
  SELECT p.patient_id, p.day, COALESCE(
    MAX(CASE WHEN o.concept_id = 1715 AND o.value_numeric BETWEEN 1 AND 366 AND o.value_numeric = floor(o.value_numeric)
             THEN CAST(o.value_numeric AS BIGINT) END),
    MAX(CASE WHEN o.concept_id = 5096 AND CAST(o.value_datetime AS DATE) - p.day BETWEEN 1 AND 366
             THEN CAST(o.value_datetime AS DATE) - p.day END), 0) AS days
  FROM pickup p LEFT JOIN obs o ON o.encounter_id = p.encounter_id AND o.voided = 0 AND o.concept_id IN (1715, 5096)
  GROUP BY p.patient_id, p.day
), short AS (
  SELECT *, day - MIN(day) OVER (PARTITION BY patient_id)
            - COALESCE(SUM(days) OVER (PARTITION BY patient_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS missing
  FROM brought
), total AS (
  SELECT patient_id, MIN(day) AS first_pickup, CAST(SUM(days) AS BIGINT) AS days_supplied,
    DATE '2018-06-20' - MIN(day) AS elapsed, MAX(missing) AS missing
  FROM short GROUP BY patient_id
)
SELECT patient_id, first_pickup, days_supplied,
  CAST(GREATEST(0, missing, elapsed - days_supplied) AS BIGINT) AS days_without,
  CAST(days_supplied + GREATEST(0, missing, elapsed - days_supplied) - elapsed AS BIGINT) AS days_left
FROM total
