-- Latest pregnancy sign at 418: answers or delivery dates in the last year, or a pregnancy enrolment in the period.
WITH visits AS (
  SELECT e.encounter_id, e.patient_id, e.encounter_datetime
  FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
  WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (5, 6) AND e.location_id = 418
), signs AS (
  SELECT v.patient_id, o.obs_datetime AS d
  FROM visits v JOIN obs o ON o.encounter_id = v.encounter_id
  WHERE o.voided = 0 AND ((o.concept_id = 1982 AND o.value_coded = 44) OR o.concept_id = 1279)
    AND o.obs_datetime BETWEEN TIMESTAMP '2017-06-20 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT patient_id, date_enrolled FROM patient_program
  WHERE voided = 0 AND program_id = 8 AND location_id = 418
    AND date_enrolled BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
  UNION ALL
  SELECT v.patient_id, v.encounter_datetime FROM visits v
  WHERE v.encounter_datetime BETWEEN TIMESTAMP '2017-06-20 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
    AND EXISTS (SELECT 1 FROM obs o WHERE o.encounter_id = v.encounter_id AND o.voided = 0 AND o.concept_id = 1600)
)
SELECT patient_id, MAX(d) AS data_gravida FROM signs GROUP BY patient_id
