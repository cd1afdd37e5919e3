-- Per patient: marital status and the oldest social history row on or before delivery, decoded.
WITH cohort AS (/*cohort*/),
cand AS (
    SELECT c.pat_id, c.pat_enc_csn_id, h.contact_date,
        (SELECT min(name) FROM code_names n WHERE n.category = 'edu_level' AND n.code = h.edu_level_c) AS education_level,
        (SELECT min(name) FROM code_names n WHERE n.category = 'smoking_tob_use' AND n.code = h.smoking_tob_use_c) AS tobacco_use,
        (SELECT min(name) FROM code_names n WHERE n.category = 'alcohol_use' AND n.code = h.ill_drug_user_c) AS drug_use
    FROM cohort c LEFT JOIN history_contacts h ON h.pat_id = c.pat_id AND h.contact_date <= c.ob_delivery_date
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pat_id ORDER BY contact_date ASC NULLS FIRST, pat_enc_csn_id,
        education_level ASC NULLS FIRST, tobacco_use ASC NULLS FIRST, drug_use ASC NULLS FIRST) AS rn
    FROM cand
)
SELECT r.pat_id, r.pat_enc_csn_id,
    (SELECT min(name) FROM code_names n WHERE n.category = 'marital_status' AND n.code = p.marital_status_c) AS marital_status,
    r.education_level, r.tobacco_use, r.drug_use
FROM ranked r JOIN patients p ON p.pat_id = r.pat_id
WHERE r.rn = 1
