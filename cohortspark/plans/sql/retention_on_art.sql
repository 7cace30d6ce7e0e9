-- ART starters (2010-2019) per facility and start month, and how many were on ART 12 months after their start.
WITH evidence AS (
  SELECT e.location_id, e.patient_id, e.encounter_datetime AS d
  FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id IS NOT NULL
    AND e.encounter_datetime <= TIMESTAMP '2019-12-31 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 1255 AND o.value_coded = 1256)
  UNION ALL
  SELECT e.location_id, e.patient_id, o.value_datetime
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  WHERE o.voided = 0 AND e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id IS NOT NULL
    AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2019-12-31 00:00:00'
  UNION ALL
  SELECT location_id, patient_id, date_enrolled FROM patient_program
  WHERE voided = 0 AND program_id = 2 AND location_id IS NOT NULL
    AND date_enrolled <= TIMESTAMP '2019-12-31 00:00:00'
  UNION ALL
  SELECT location_id, patient_id, encounter_datetime FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND location_id IS NOT NULL
    AND encounter_datetime <= TIMESTAMP '2019-12-31 00:00:00'
), cohort AS (
  SELECT ev.location_id, ev.patient_id, MIN(ev.d) AS data_inicio
  FROM evidence ev JOIN patient p ON p.patient_id = ev.patient_id AND p.voided = 0
  GROUP BY 1, 2
  HAVING MIN(ev.d) BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2019-12-31 00:00:00'
), checks AS (
  SELECT *, data_inicio + INTERVAL 12 MONTH AS check_at FROM cohort
  WHERE data_inicio + INTERVAL 12 MONTH <= TIMESTAMP '2019-12-31 00:00:00'
), latest AS (
  SELECT c.location_id, c.patient_id, c.check_at, MAX(e.encounter_datetime) AS last_pickup
  FROM checks c JOIN encounter e ON e.patient_id = c.patient_id AND e.location_id = c.location_id
  WHERE e.voided = 0 AND e.encounter_type = 18 AND e.encounter_datetime <= c.check_at
  GROUP BY 1, 2, 3
), due AS (
  SELECT l.location_id, l.patient_id, l.check_at, MAX(o.value_datetime) AS due_date
  FROM latest l
  JOIN encounter e ON e.patient_id = l.patient_id AND e.location_id = l.location_id
    AND e.encounter_type = 18 AND e.encounter_datetime = l.last_pickup
  JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  GROUP BY 1, 2, 3
), status AS (
  SELECT c.location_id, c.data_inicio,
    EXISTS (SELECT 1 FROM due d WHERE d.location_id = c.location_id AND d.patient_id = c.patient_id
              AND d.check_at = c.check_at
              AND date_diff('day', CAST(d.due_date AS DATE), CAST(c.check_at AS DATE)) <= 28)
    AND NOT EXISTS (
      SELECT 1 FROM patient_program pp JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
      WHERE pp.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = c.location_id
        AND pp.patient_id = c.patient_id AND ps.state IN (7, 8, 9, 10) AND ps.start_date IS NOT NULL
        AND CAST(ps.start_date AS TIMESTAMP) <= c.check_at
        AND (ps.end_date IS NULL OR CAST(ps.end_date AS TIMESTAMP) > c.check_at)
    ) AS on_art
  FROM checks c
)
SELECT location_id, CAST(date_trunc('month', data_inicio) AS DATE) AS start_month, COUNT(*) AS started,
       COUNT(*) FILTER (WHERE on_art) AS retained
FROM status GROUP BY 1, 2
