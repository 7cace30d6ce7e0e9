-- Patients on ART at each month's end, found month by month, against those of the month before.
WITH month AS (
  SELECT CAST(m AS DATE) AS month, m AS s, m + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS e
  FROM range(TIMESTAMP '2009-12-01', TIMESTAMP '2020-01-01', INTERVAL 1 MONTH) r(m)
), patients AS (
  SELECT patient_id FROM patient WHERE voided = 0
), latest AS (
  SELECT month, e, location_id, patient_id, MAX(encounter_datetime) AS seen
  FROM month JOIN encounter ON encounter_datetime <= e
  WHERE voided = 0 AND encounter_type = 18 AND location_id IS NOT NULL AND patient_id IN (FROM patients)
  GROUP BY ALL
), due AS (
  SELECT v.location_id, v.patient_id, v.encounter_datetime AS seen, MAX(o.value_datetime) AS due
  FROM encounter v JOIN obs o ON o.encounter_id = v.encounter_id
  WHERE v.encounter_type = 18 AND o.voided = 0 AND o.concept_id = 5096
  GROUP BY ALL
), exited AS (
  SELECT pp.location_id, pp.patient_id, MIN(ps.start_date) AS exit_date
  FROM patient_program pp JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
  GROUP BY ALL
), on_art AS (
  SELECT l.month, l.location_id, l.patient_id
  FROM latest l
  JOIN due d ON d.location_id = l.location_id AND d.patient_id = l.patient_id AND d.seen = l.seen
  LEFT JOIN exited x ON x.location_id = l.location_id AND x.patient_id = l.patient_id
  WHERE CAST(l.e AS DATE) - CAST(d.due AS DATE) <= 28 AND (x.exit_date IS NULL OR x.exit_date > l.e)
), evidence AS (
  SELECT e.location_id, e.patient_id, e.encounter_datetime AS seen
  FROM encounter e
  WHERE e.voided = 0 AND (e.encounter_type = 18 OR e.encounter_type IN (6, 9) AND EXISTS (
    SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 1255 AND o.value_coded = 1256))
  UNION ALL
  SELECT e.location_id, e.patient_id, o.value_datetime
  FROM encounter e JOIN obs o ON o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND o.voided = 0 AND e.encounter_type IN (18, 6, 9) AND o.concept_id = 1190
  UNION ALL
  SELECT location_id, patient_id, date_enrolled FROM patient_program WHERE voided = 0 AND program_id = 2
), started AS (
  SELECT location_id, patient_id, MIN(seen) AS seen FROM evidence GROUP BY ALL
), change AS (
  SELECT m.month, m.s, m.e, k.location_id, k.patient_id, a.patient_id IS NOT NULL AS now, b.patient_id IS NOT NULL AS before
  FROM month m
  JOIN (SELECT month, location_id, patient_id FROM on_art
        UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE), location_id, patient_id FROM on_art) k ON k.month = m.month
  LEFT JOIN on_art a ON a.month = m.month AND a.location_id = k.location_id AND a.patient_id = k.patient_id
  LEFT JOIN on_art b ON b.month = m.month - INTERVAL 1 MONTH AND b.location_id = k.location_id AND b.patient_id = k.patient_id
  WHERE m.month >= DATE '2010-01-01'
)
SELECT c.location_id, c.month, COUNT(*) FILTER (now) AS n_on_art, COUNT(*) FILTER (now AND NOT before) AS n_gained,
  COUNT(*) FILTER (now AND NOT before AND st.seen BETWEEN c.s AND c.e) AS n_new,
  COUNT(*) FILTER (before AND NOT now) AS n_lost,
  COUNT(*) FILTER (before AND NOT now AND x.exit_date <= c.e) AS n_exited
FROM change c
LEFT JOIN started st ON st.location_id = c.location_id AND st.patient_id = c.patient_id
LEFT JOIN exited x ON x.location_id = c.location_id AND x.patient_id = c.patient_id
GROUP BY c.location_id, c.month
