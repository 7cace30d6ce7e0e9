-- Share still in care by days since the first pickup; lost on the last episode's due date if 28 days have passed.
WITH episodes AS (
WITH pickup AS (
  SELECT e.patient_id, e.encounter_datetime AS taken,
    MAX(CASE WHEN CAST(o.value_datetime AS DATE) >= CAST(e.encounter_datetime AS DATE) THEN o.value_datetime END) AS due
  FROM encounter e
  LEFT JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  WHERE e.voided = 0 AND e.encounter_type = 18 AND e.encounter_datetime < TIMESTAMP '2020-01-01 00:00:00'
    AND e.patient_id IN (SELECT patient_id FROM patient WHERE voided = 0)
  GROUP BY ALL
), ordered AS (
  SELECT *, LAG(taken) OVER w AS previous, CAST(taken AS DATE) - CAST(LAG(due) OVER w AS DATE) AS gap
  FROM pickup WINDOW w AS (PARTITION BY patient_id ORDER BY taken)
), numbered AS (
  SELECT *, SUM(CASE WHEN previous IS NULL OR gap > 28 THEN 1 ELSE 0 END)
    OVER (PARTITION BY patient_id ORDER BY taken) AS episode
  FROM ordered
)
SELECT patient_id, CAST(episode AS INTEGER) AS episode, MIN(taken) AS first_pickup, MAX(taken) AS last_pickup,
  COUNT(*) AS n_pickups, LAST(due ORDER BY taken) AS due_date,
  CASE WHEN episode > 1 THEN CAST(FIRST(gap ORDER BY taken) AS INTEGER) END AS gap_days
FROM numbered
GROUP BY patient_id, episode
), history AS (
  SELECT CAST(MIN(first_pickup) AS DATE) AS begin, CAST(LAST(due_date ORDER BY episode) AS DATE) AS due,
    CAST(LAST(last_pickup ORDER BY episode) AS DATE) AS final_pickup
  FROM episodes GROUP BY patient_id
), timed AS (
  SELECT year(begin) AS start_year, COALESCE(DATE '2020-01-01' - due > 28, false) AS is_lost,
    CASE WHEN due IS NULL THEN final_pickup WHEN DATE '2020-01-01' - due > 28 THEN due ELSE DATE '2020-01-01' END - begin AS time
  FROM history
), days AS (
  SELECT DISTINCT start_year, time AS day FROM timed WHERE is_lost
), risk AS (
  SELECT d.start_year, d.day, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE t.is_lost AND t.time = d.day) AS lost
  FROM days d JOIN timed t ON t.start_year = d.start_year AND t.time >= d.day
  GROUP BY d.start_year, d.day
)
SELECT CAST(start_year AS INTEGER) AS start_year, CAST(day AS INTEGER) AS day, at_risk, lost,
  PRODUCT(1 - lost / at_risk) OVER (PARTITION BY start_year ORDER BY day) AS in_care
FROM risk
