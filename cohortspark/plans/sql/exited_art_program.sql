-- Patients with an open ART exit state (7-10) at 418 that started on or before the end.
SELECT DISTINCT pp.patient_id
FROM patient_program pp
JOIN patient p ON p.patient_id = pp.patient_id
JOIN patient_state ps ON ps.patient_program_id = pp.patient_program_id
WHERE pp.voided = 0 AND p.voided = 0 AND ps.voided = 0 AND pp.program_id = 2 AND pp.location_id = 418
  AND ps.state IN (7, 8, 9, 10) AND ps.end_date IS NULL
  AND CAST(ps.start_date AS TIMESTAMP) <= TIMESTAMP '2018-06-20 00:00:00'
