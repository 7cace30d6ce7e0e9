-- The live name with the lowest id per person.
SELECT n.person_name_id, n.person_id, n.given_name, n.middle_name, n.family_name
FROM person_name n
JOIN (SELECT person_id, MIN(person_name_id) AS id FROM person_name WHERE voided = 0 GROUP BY person_id) m
  ON m.person_id = n.person_id AND m.id = n.person_name_id
