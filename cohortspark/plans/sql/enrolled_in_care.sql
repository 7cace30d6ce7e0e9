-- Live patients with an intake visit or a pre-ART enrolment at 212 on or before the end.
SELECT e.patient_id FROM encounter e JOIN patient p ON p.patient_id = e.patient_id
WHERE e.voided = 0 AND p.voided = 0 AND e.encounter_type IN (5, 7) AND e.location_id = 212
  AND e.encounter_datetime <= TIMESTAMP '2018-12-20 00:00:00'
UNION
SELECT pp.patient_id FROM patient_program pp JOIN patient p ON p.patient_id = pp.patient_id
WHERE pp.voided = 0 AND p.voided = 0 AND pp.program_id = 1 AND pp.location_id = 212
  AND pp.date_enrolled <= TIMESTAMP '2018-12-20 00:00:00'
