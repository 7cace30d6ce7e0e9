-- New ART starters at 418 in 2017-07-21 .. 2018-06-20, minus transfers in, with contact details.
WITH evidence AS (
  SELECT e.patient_id, e.encounter_datetime AS d
  FROM encounter e
  WHERE e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 1255 AND o.value_coded = 1256)
  UNION ALL
  SELECT e.patient_id, o.value_datetime
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  WHERE o.voided = 0 AND e.voided = 0 AND e.encounter_type IN (18, 6, 9) AND e.location_id = 418
    AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT patient_id, date_enrolled FROM patient_program
  WHERE voided = 0 AND program_id = 2 AND location_id = 418 AND date_enrolled <= TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT patient_id, encounter_datetime FROM encounter
  WHERE voided = 0 AND encounter_type = 18 AND location_id = 418
    AND encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
), cohort AS (
  SELECT ev.patient_id FROM evidence ev JOIN patient p ON p.patient_id = ev.patient_id AND p.voided = 0
  GROUP BY ev.patient_id
  HAVING MIN(ev.d) BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
), transferred AS (
  SELECT pp.patient_id FROM patient_program pp
  JOIN patient p ON p.patient_id = pp.patient_id
  JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
  WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
    AND ps.state = 29 AND CAST(ps.start_date AS TIMESTAMP) = pp.date_enrolled
    AND CAST(ps.start_date AS TIMESTAMP) BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
), last_pickup AS (
  SELECT l.patient_id, l.encounter_datetime
  FROM (SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
        FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
        WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 18 AND e.location_id = 418
        GROUP BY e.patient_id) l
  WHERE EXISTS (SELECT 1 FROM encounter e JOIN obs o ON o.encounter_id = e.encounter_id
                WHERE e.patient_id = l.patient_id AND e.encounter_datetime = l.encounter_datetime
                  AND e.encounter_type = 18 AND e.location_id = 418 AND o.voided = 0 AND o.concept_id = 5096)
), last_consultation AS (
  SELECT l.patient_id, MAX(o.value_datetime) AS value_datetime
  FROM (SELECT e.patient_id, MAX(e.encounter_datetime) AS encounter_datetime
        FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
        WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (6, 9) AND e.location_id = 418
          AND e.encounter_datetime <= TIMESTAMP '2018-06-20 00:00:00'
        GROUP BY e.patient_id) l
  JOIN encounter e ON e.patient_id = l.patient_id AND e.encounter_datetime = l.encounter_datetime
    AND e.encounter_type IN (6, 9) AND e.location_id = 418
  JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0 AND o.concept_id = 1410
  GROUP BY l.patient_id
), children AS (
  SELECT person_id, MAX(value_numeric) AS filhos FROM obs
  WHERE voided = 0 AND concept_id = 5573 AND location_id = 418 AND obs_datetime < TIMESTAMP '2018-06-20 00:00:00'
  GROUP BY person_id
), pregnant AS (
  SELECT e.patient_id FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  JOIN obs o ON o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND p.voided = 0 AND o.voided = 0 AND e.encounter_type IN (5, 6) AND e.location_id = 418
    AND ((o.concept_id = 1982 AND o.value_coded = 44) OR o.concept_id = 1279)
    AND o.obs_datetime BETWEEN TIMESTAMP '2017-06-20 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
  UNION
  SELECT patient_id FROM patient_program
  WHERE voided = 0 AND program_id = 8 AND location_id = 418
    AND date_enrolled BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
  UNION
  SELECT e.patient_id FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  JOIN obs o ON o.encounter_id = e.encounter_id
  WHERE e.voided = 0 AND p.voided = 0 AND o.voided = 0 AND e.encounter_type IN (5, 6) AND e.location_id = 418
    AND o.concept_id = 1600
    AND e.encounter_datetime BETWEEN TIMESTAMP '2017-06-20 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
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
SELECT c.patient_id, ident.identifier AS nid, '' AS owner_name,
  coalesce(names.given_name, '') || ' ' || coalesce(names.middle_name, '') AS nome,
  coalesce(names.family_name, '') AS apelido,
  per.gender AS genero, per.birthdate AS data_do_nacimento,
  strftime(lp.encounter_datetime, '%d/%m/%Y') AS data_ultima_consulta,
  strftime(lc.value_datetime, '%d/%m/%Y') AS data_proxima_consulta,
  children.filhos,
  CASE WHEN c.patient_id IN (SELECT patient_id FROM pregnant) THEN 'TRUE' ELSE '' END AS gravida,
  'tarv' AS estado_tarv, phones.telefone,
  places.state_province AS provincia, places.county_district AS distrito,
  places.address5 AS bairro, places.address1 AS celula, '0' AS a_faltar
FROM cohort c
LEFT JOIN ident ON ident.patient_id = c.patient_id
LEFT JOIN names ON names.person_id = c.patient_id
LEFT JOIN person per ON per.person_id = c.patient_id
LEFT JOIN last_pickup lp ON lp.patient_id = c.patient_id
LEFT JOIN last_consultation lc ON lc.patient_id = c.patient_id
LEFT JOIN children ON children.person_id = c.patient_id
LEFT JOIN phones ON phones.person_id = c.patient_id
LEFT JOIN places ON places.person_id = c.patient_id
WHERE c.patient_id NOT IN (SELECT patient_id FROM transferred)
