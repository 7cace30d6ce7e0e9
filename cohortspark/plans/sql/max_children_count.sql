-- Largest recorded number of children at 418 strictly before the end, per person.
SELECT person_id, MAX(value_numeric) AS filhos
FROM obs
WHERE voided = 0 AND concept_id = 5573 AND location_id = 418
  AND obs_datetime < TIMESTAMP '2018-06-20 00:00:00'
GROUP BY person_id
