-- Every live encounter with its latest answer to each question.
SELECT e.encounter_id, e.patient_id, e.encounter_type, e.encounter_datetime, e.location_id,
  ARG_MAX(o.value_datetime, o.obs_id) FILTER (o.concept_id = 5096 AND o.value_datetime IS NOT NULL) AS next_pickup,
  ARG_MAX(o.value_datetime, o.obs_id) FILTER (o.concept_id = 1410 AND o.value_datetime IS NOT NULL) AS next_consultation,
  ARG_MAX(o.value_datetime, o.obs_id) FILTER (o.concept_id = 1190 AND o.value_datetime IS NOT NULL) AS art_start_date,
  ARG_MAX(o.value_datetime, o.obs_id) FILTER (o.concept_id = 1600 AND o.value_datetime IS NOT NULL) AS delivery_date,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 1255 AND o.value_coded IS NOT NULL) AS art_plan,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 1982 AND o.value_coded IS NOT NULL) AS pregnant,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 6263 AND o.value_coded IS NOT NULL) AS register_book,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 6309 AND o.value_coded IS NOT NULL) AS contact_consent,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 1088 AND o.value_coded IS NOT NULL) AS regimen,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 5356 AND o.value_coded IS NOT NULL) AS clinical_stage,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 2016 AND o.value_coded IS NOT NULL) AS visit_reason,
  ARG_MAX(o.value_coded, o.obs_id) FILTER (o.concept_id = 2017 AND o.value_coded IS NOT NULL) AS patient_found,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 5573 AND o.value_numeric IS NOT NULL) AS children,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 1279 AND o.value_numeric IS NOT NULL) AS weeks_pregnant,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 5089 AND o.value_numeric IS NOT NULL) AS weight,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 856 AND o.value_numeric IS NOT NULL) AS viral_load,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 5497 AND o.value_numeric IS NOT NULL) AS cd4,
  ARG_MAX(o.value_numeric, o.obs_id) FILTER (o.concept_id = 1715 AND o.value_numeric IS NOT NULL) AS days_of_drugs,
  ARG_MAX(o.value_text, o.obs_id) FILTER (o.concept_id = 1390 AND o.value_text IS NOT NULL) AS notes
FROM encounter e
LEFT JOIN obs o ON o.encounter_id = e.encounter_id AND o.voided = 0
WHERE e.voided = 0
GROUP BY ALL
