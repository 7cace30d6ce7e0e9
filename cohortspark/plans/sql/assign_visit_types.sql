-- Visit type of every encounter from the standard lookup; a patient's first live follow-up is type 5.
WITH mapping(encounter_type, visit_type) AS (
  VALUES (12, 1), (26, 2), (10, 4), (13, 7), (18, 8), (23, 9), (11, 9), (19, 10), (24, 10), (29, 10), (8, 11),
         (5, 12), (7, 12), (1, 12), (3, 12), (27, 13), (32, 14), (33, 14), (30, 10), (21, 15), (34, 10),
         (25, 13), (28, 1)
), firsts AS (
  SELECT encounter_id FROM (
    SELECT encounter_id, ROW_NUMBER() OVER (PARTITION BY patient_id
                                            ORDER BY encounter_datetime NULLS LAST, encounter_id) AS rn
    FROM encounter WHERE voided = 0 AND encounter_type IN (6, 9)
  ) WHERE rn = 1
)
SELECT e.encounter_id, e.patient_id, e.encounter_type,
  CAST(CASE WHEN e.encounter_type IN (6, 9)
            THEN CASE WHEN e.encounter_id IN (SELECT encounter_id FROM firsts) THEN 5 ELSE 3 END
            ELSE m.visit_type END AS INTEGER) AS visit_type
FROM encounter e LEFT JOIN mapping m ON m.encounter_type = e.encounter_type
