-- Pre-ART book entries at 212 in 2010-09-21 .. 2018-12-20 of patients in care and not on ART,
-- with enrolment flags and their most telling pre-ART state.
WITH cohort AS (
  SELECT e.patient_id, MIN(e.encounter_datetime) AS data_inicio
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type = 32 AND e.location_id = 212
    AND e.encounter_datetime <= TIMESTAMP '2018-12-20 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = e.encounter_id AND o.voided = 0
                AND o.concept_id = 6263 AND o.value_coded IN (6259, 6260))
  GROUP BY e.patient_id
  HAVING MIN(e.encounter_datetime) BETWEEN TIMESTAMP '2010-09-21 00:00:00' AND TIMESTAMP '2018-12-20 00:00:00'
), in_care AS (
  SELECT e.patient_id FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (5, 7) AND e.location_id = 212
    AND e.encounter_datetime <= TIMESTAMP '2018-12-20 00:00:00'
  UNION
  SELECT pp.patient_id FROM patient_program pp JOIN patient p ON p.patient_id = pp.patient_id
  WHERE pp.voided = 0 AND p.voided = 0 AND pp.program_id = 1 AND pp.location_id = 212
    AND pp.date_enrolled <= TIMESTAMP '2018-12-20 00:00:00'
), enrolled AS (
  SELECT pp.patient_id, pp.program_id FROM patient_program pp JOIN patient p ON p.patient_id = pp.patient_id
  WHERE pp.voided = 0 AND p.voided = 0 AND pp.location_id = 212
    AND pp.date_enrolled <= TIMESTAMP '2018-12-20 00:00:00'
), started AS (
  SELECT e.patient_id FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
  JOIN patient p ON p.patient_id = e.patient_id
  WHERE o.voided = 0 AND e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (18, 6, 9)
    AND e.location_id = 212 AND o.concept_id = 1190 AND o.value_datetime IS NOT NULL
    AND o.value_datetime <= TIMESTAMP '2018-12-20 00:00:00'
), labels AS (
  SELECT DISTINCT cn.concept_id, cn.name FROM concept_name cn
  WHERE cn.concept_id IN (SELECT concept_id FROM workflow_state WHERE program_id = 1)
    AND cn.name IN ('ACTIVO NO PROGRAMA', 'ABANDONO', 'TRANSFERIDO PARA', 'OBITOU', 'TRANSFERIDO DE')
), exit_state AS (
  SELECT patient_id, name FROM (
    SELECT pp.patient_id, l.name, ROW_NUMBER() OVER (
             PARTITION BY pp.patient_id
             ORDER BY CASE l.name WHEN 'TRANSFERIDO DE' THEN 1 WHEN 'OBITOU' THEN 2
                                  WHEN 'TRANSFERIDO PARA' THEN 3 ELSE 4 END, l.concept_id) AS rn
    FROM patient_state ps
    JOIN patient_program pp ON pp.patient_program_id = ps.patient_program_id AND pp.program_id = 1
    JOIN workflow_state ws ON ws.program_workflow_state_id = ps.state
    JOIN labels l ON l.concept_id = ws.concept_id
    WHERE l.name <> 'ABANDONO'
  ) WHERE rn = 1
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
)
SELECT c.patient_id, ident.identifier AS "NID",
  coalesce(names.given_name, '') || ' ' || coalesce(names.middle_name, '') || ' ' || coalesce(names.family_name, '')
    AS "NomeCompleto",
  per.gender,
  CAST(ROUND(date_diff('day', per.birthdate, DATE '2018-12-20') / 365.0) AS INTEGER) AS idade_actual,
  places.county_district AS "Distrito", places.address2 AS "PAdministrativo", places.address6 AS "Localidade",
  places.address5 AS "Bairro", places.address1 AS "PontoReferencia",
  c.data_inicio,
  CASE WHEN EXISTS (SELECT 1 FROM enrolled x WHERE x.patient_id = c.patient_id AND x.program_id = 1)
       THEN 'SIM' ELSE 'NAO' END AS registado_progr_pre_tarv,
  'NAO' AS registado_progr_tarv,
  CASE WHEN EXISTS (SELECT 1 FROM started x WHERE x.patient_id = c.patient_id) THEN 'SIM' ELSE 'NAO' END
    AS iniciou_tarv,
  s.name AS tipo_saida
FROM cohort c
JOIN person per ON per.person_id = c.patient_id
JOIN exit_state s ON s.patient_id = c.patient_id
LEFT JOIN ident ON ident.patient_id = c.patient_id
LEFT JOIN names ON names.person_id = c.patient_id
LEFT JOIN places ON places.person_id = c.patient_id
WHERE c.patient_id IN (SELECT patient_id FROM in_care)
  AND NOT EXISTS (SELECT 1 FROM enrolled x WHERE x.patient_id = c.patient_id AND x.program_id = 2)
