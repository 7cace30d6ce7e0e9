-- The live address with the lowest id per person.
SELECT a.person_address_id, a.person_id, a.state_province, a.county_district, a.address1, a.address2,
       a.address5, a.address6
FROM person_address a
JOIN (SELECT person_id, MIN(person_address_id) AS id FROM person_address WHERE voided = 0 GROUP BY person_id) m
  ON m.person_id = a.person_id AND m.id = a.person_address_id
