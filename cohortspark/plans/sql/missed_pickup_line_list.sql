-- Patients at 418 whose latest pickup's due date is 4-11 days before 2018-06-20, with contact details.
WITH latest AS (
  SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY e.patient_id
), exited AS (
  SELECT pp.patient_id FROM patient_program pp
  JOIN patient p ON p.patient_id = pp.patient_id
  JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
    AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
    AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
), late AS (
  SELECT l.patient_id, l.encounter_datetime, MAX(o.value_datetime) AS due_date
  FROM latest l JOIN obs o ON o.person_id = l.patient_id AND o.obs_datetime = l.encounter_datetime
  WHERE o.voided = 0 AND o.concept_id = 5096 AND o.location_id = 418
    AND date_diff('day', CAST(o.value_datetime AS DATE), DATE '2018-06-20') BETWEEN 4 AND 11
    AND l.patient_id NOT IN (SELECT patient_id FROM exited)
  GROUP BY l.patient_id, l.encounter_datetime
), children AS (
  SELECT person_id, MAX(value_numeric) AS filhos FROM obs
  WHERE voided = 0 AND concept_id = 5573 AND location_id = 418 AND obs_datetime < TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY person_id
), ident AS (
  SELECT i.patient_id, i.identifier FROM patient_identifier i
  JOIN (SELECT patient_id, MIN(patient_identifier_id) AS id FROM patient_identifier WHERE voided = 0
        GROUP BY patient_id) m ON m.id = i.patient_identifier_id
), names AS (
  SELECT n.person_id, n.given_name, n.middle_name, n.family_name FROM person_name n
  JOIN (SELECT person_id, MIN(person_name_id) AS id FROM person_name WHERE voided = 0 GROUP BY person_id) m
    ON m.id = n.person_name_id
), places AS (
  SELECT a.* FROM person_address a
  JOIN (SELECT person_id, MIN(person_address_id) AS id FROM person_address WHERE voided = 0 GROUP BY person_id) m
    ON m.id = a.person_address_id
), phones AS (
  SELECT person_id, MIN(value COLLATE "C") AS telefone FROM person_attribute
  WHERE voided = 0 AND person_attribute_type_id = 9 AND value IS NOT NULL AND value <> ''
  GROUP BY person_id
)
SELECT l.patient_id, ident.identifier AS nid, '' AS owner_name,
  coalesce(names.given_name, '') || ' ' || coalesce(names.middle_name, '') AS nome,
  coalesce(names.family_name, '') AS apelido,
  per.gender AS genero, per.birthdate AS data_do_nacimento,
  strftime(l.encounter_datetime, '%d/%m/%Y') AS data_ultima_consulta,
  strftime(l.due_date, '%d/%m/%Y') AS data_proxima_consulta,
  children.filhos, '' AS gravida, 'tarv' AS estado_tarv, phones.telefone,
  places.county_district AS provincia, places.address2 AS distrito,
  places.address5 AS bairro, places.address1 AS celula, '1' AS a_faltar
FROM late l
JOIN person per ON per.person_id = l.patient_id
LEFT JOIN ident ON ident.patient_id = l.patient_id
LEFT JOIN names ON names.person_id = l.patient_id
LEFT JOIN children ON children.person_id = l.patient_id
LEFT JOIN phones ON phones.person_id = l.patient_id
LEFT JOIN places ON places.person_id = l.patient_id
