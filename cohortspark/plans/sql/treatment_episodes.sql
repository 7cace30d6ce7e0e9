-- Pickups in time order; one more than 28 days after the previous due date begins a new episode.
WITH pickup AS (
  SELECT e.patient_id, e.encounter_datetime AS taken,
    MAX(CASE WHEN CAST(o.value_datetime AS DATE) >= CAST(e.encounter_datetime AS DATE) THEN o.value_datetime END) AS due
  FROM encounter e
  LEFT JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  WHERE e.voided = 0 AND e.encounter_type = 18 AND e.encounter_datetime IS NOT NULL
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
