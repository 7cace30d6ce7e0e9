-- The smallest non-empty live phone value per person, untrimmed.
SELECT person_id, MIN(value COLLATE "C") AS telefone
FROM person_attribute
WHERE voided = 0 AND person_attribute_type_id = 9 AND value IS NOT NULL AND value <> ''
GROUP BY person_id
