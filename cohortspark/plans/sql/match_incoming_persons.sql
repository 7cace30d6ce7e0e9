-- Every incoming person beside every registered one, by name and by birthdate or phone.
WITH names AS (
  SELECT 'here' AS side, * FROM person_name UNION ALL BY NAME SELECT 'incoming' AS side, * FROM incoming_person_name
), spelt AS (
  SELECT DISTINCT side, person_id, regexp_replace(strip_accents(lower(given_name || family_name)), '\s', '', 'g') AS name
  FROM names WHERE voided = 0 AND trim(given_name) <> '' AND trim(family_name) <> ''
), attributes AS (
  SELECT 'here' AS side, person_id, person_attribute_type_id AS kind, value, voided FROM person_attribute
  UNION ALL
  SELECT 'incoming', person_id, a.person_attribute_type_id, a.value, a.voided
  FROM (SELECT person_id, unnest(attributes) AS a FROM incoming_person)
), phones AS (
  SELECT side, person_id, list(right(regexp_replace(value, '[^0-9]', '', 'g'), 9)) AS phones
  FROM attributes
  WHERE voided = 0 AND kind IN (8, 9) AND length(regexp_replace(value, '[^0-9]', '', 'g')) >= 9
  GROUP BY ALL
), people AS (
  SELECT 'here' AS side, person_id, birthdate FROM person WHERE voided = 0
  UNION ALL
  SELECT 'incoming', person_id, birthdate FROM incoming_person WHERE voided = 0
), described AS (
  SELECT p.side, p.person_id, s.name, nullif(p.birthdate, DATE '1900-01-01') AS birthdate, coalesce(f.phones, []) AS phones
  FROM people p JOIN spelt s USING (side, person_id) LEFT JOIN phones f USING (side, person_id)
)
SELECT a.person_id AS incoming_id, b.person_id, CAST(min(levenshtein(a.name, b.name)) AS INTEGER) AS distance,
  coalesce(any_value(a.birthdate = b.birthdate), false) AS same_birthdate,
  any_value(list_has_any(a.phones, b.phones)) AS same_phone
FROM described a JOIN described b ON a.side = 'incoming' AND b.side = 'here'
  AND levenshtein(a.name, b.name) <= 2 AND (a.birthdate = b.birthdate OR list_has_any(a.phones, b.phones))
GROUP BY ALL
