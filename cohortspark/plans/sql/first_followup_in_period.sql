-- First live follow-up in the period at any facility, with no patient check.
SELECT patient_id, MIN(encounter_datetime) AS data_seguimento
FROM encounter
WHERE voided = 0 AND encounter_type IN (6, 9)
  AND encounter_datetime BETWEEN TIMESTAMP '2017-07-21 00:00:00' AND TIMESTAMP '2018-06-20 00:00:00'
GROUP BY patient_id
