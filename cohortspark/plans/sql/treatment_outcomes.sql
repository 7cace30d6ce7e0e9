-- One outcome at 2018-06-20 per facility and patient with a pickup there.
WITH pickup AS (
  SELECT e.location_id, e.patient_id, e.encounter_id, e.encounter_datetime, e.voided
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id AND p.voided = 0
  WHERE e.encounter_type = 18 AND e.location_id IS NOT NULL AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
), people AS (
  SELECT location_id, patient_id, MAX(encounter_datetime) AS latest FROM pickup WHERE voided = 0 GROUP BY ALL
), exits AS (
  SELECT pp.location_id, pp.patient_id, LIST(ps.state) AS states
  FROM patient_program pp JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND ps.state IN (7, 8, 9, 10)
    AND ps.end_date IS NULL AND ps.start_date <= DATE '2018-06-20'
  GROUP BY ALL
), on_art AS (
  SELECT w.location_id, w.patient_id
  FROM people w
  JOIN pickup k ON k.location_id = w.location_id AND k.patient_id = w.patient_id AND k.encounter_datetime = w.latest
  JOIN obs o ON o.encounter_id = k.encounter_id AND o.voided = 0 AND o.concept_id = 5096
  WHERE NOT EXISTS (SELECT 1 FROM exits x WHERE x.location_id = w.location_id AND x.patient_id = w.patient_id)
  GROUP BY ALL
  HAVING date_diff('day', CAST(MAX(o.value_datetime) AS DATE), DATE '2018-06-20') <= 28
)
SELECT w.location_id, w.patient_id, CASE
  WHEN list_contains(x.states, 10) OR EXISTS (
    SELECT 1 FROM person n WHERE n.person_id = w.patient_id AND n.dead = 1 AND n.death_date <= DATE '2018-06-20') THEN 'died'
  WHEN EXISTS (SELECT 1 FROM on_art a WHERE a.patient_id = w.patient_id AND a.location_id = w.location_id) THEN 'on_art'
  WHEN EXISTS (SELECT 1 FROM on_art a WHERE a.patient_id = w.patient_id AND a.location_id <> w.location_id) THEN 'elsewhere'
  WHEN list_contains(x.states, 7) THEN 'transferred'
  WHEN list_contains(x.states, 8) THEN 'suspended'
  WHEN list_contains(x.states, 9) THEN 'abandoned'
  ELSE 'lost' END AS outcome
FROM people w LEFT JOIN exits x ON x.location_id = w.location_id AND x.patient_id = w.patient_id
