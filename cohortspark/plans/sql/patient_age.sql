-- Age at 2018-12-20 in days / 365, rounded to the nearest year, for persons with a birthdate.
SELECT person_id, CAST(ROUND(date_diff('day', birthdate, DATE '2018-12-20') / 365.0) AS INTEGER) AS idade_actual
FROM person WHERE birthdate IS NOT NULL
