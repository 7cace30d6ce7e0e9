-- Home-tracing visits with their latest answers and the pickups before and after them.
WITH visit AS (
  SELECT e.patient_id, e.encounter_datetime,
    ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 2016 AND o.value_coded IS NOT NULL) AS reason,
    ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 2017 AND o.value_coded IS NOT NULL) AS found
  FROM encounter e
  LEFT JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0
  WHERE e.voided = 0 AND e.encounter_type = 21 AND e.encounter_datetime IS NOT NULL
  GROUP BY ALL
), around AS (
  SELECT v.patient_id, v.encounter_datetime,
    MAX(p.encounter_datetime) FILTER (p.encounter_datetime <= v.encounter_datetime) AS last_pickup,
    MIN(p.encounter_datetime) FILTER (p.encounter_datetime > v.encounter_datetime) AS next_pickup
  FROM visit v
  LEFT JOIN encounter p ON p.patient_id = v.patient_id AND p.voided = 0 AND p.encounter_type = 18
  GROUP BY ALL
)
SELECT patient_id, encounter_datetime, reason, found, last_pickup, next_pickup,
  CAST(CAST(next_pickup AS DATE) - CAST(encounter_datetime AS DATE) AS INTEGER) AS days_to_return
FROM visit JOIN around USING (patient_id, encounter_datetime)
