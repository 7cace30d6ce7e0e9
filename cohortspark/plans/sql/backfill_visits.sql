-- The patient's visit of the day, or a new one numbered after the highest id in use.
WITH used AS (
  SELECT GREATEST((SELECT MAX(visit_id) FROM visit), (SELECT MAX(visit_id) FROM encounter)) AS highest,
    (SELECT MIN(encounter_id) FROM encounter) AS lowest
), missing AS (
  SELECT encounter_id, patient_id, encounter_datetime, CAST(encounter_datetime AS DATE) AS day
  FROM encounter e
  WHERE voided = 0 AND encounter_datetime IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM visit v WHERE v.visit_id = e.visit_id)
), known AS (
  SELECT patient_id, CAST(date_started AS DATE) AS day, MIN(visit_id) AS visit_id, ARG_MIN(date_started, visit_id) AS date_started
  FROM visit WHERE voided = 0 GROUP BY ALL
)
SELECT m.encounter_id,
  COALESCE(k.visit_id, highest + 1 - lowest + MIN(m.encounter_id) OVER same_day) AS visit_id,
  k.visit_id IS NULL AS created,
  COALESCE(k.date_started, MIN(m.encounter_datetime) OVER same_day) AS date_started
FROM missing m CROSS JOIN used LEFT JOIN known k ON k.patient_id = m.patient_id AND k.day = m.day
WINDOW same_day AS (PARTITION BY m.patient_id, m.day)
