-- Social and obstetric history per delivery stay: the latest qualifying history row of each kind.
WITH cohort AS (/*cohort*/),
soc AS (
    SELECT c.pat_enc_csn_id, h.edu_level_c, h.smoking_tob_use_c, h.ill_drug_user_c,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id ORDER BY h.contact_date DESC, h.hx_csn_id DESC,
            h.edu_level_c DESC NULLS LAST, h.smoking_tob_use_c DESC NULLS LAST, h.ill_drug_user_c DESC NULLS LAST) AS rn
    FROM cohort c JOIN history_contacts h ON h.pat_id = c.pat_id AND h.contact_date <= c.ob_delivery_date
),
obh AS (
    SELECT c.pat_enc_csn_id, h.ob_gravidity, h.ob_parity, h.ob_premature,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id ORDER BY h.contact_date DESC, h.hx_csn_id DESC,
            h.ob_gravidity DESC NULLS LAST, h.ob_parity DESC NULLS LAST, h.ob_premature DESC NULLS LAST) AS rn
    FROM cohort c JOIN history_contacts h ON h.pat_id = c.pat_id AND h.hx_link_enc_csn_id = c.pat_enc_csn_id
)
SELECT c.pat_id, c.pat_enc_csn_id,
    (SELECT min(name) FROM code_names n WHERE n.category = 'marital_status' AND n.code = p.marital_status_c) AS marital_status,
    (SELECT min(name) FROM code_names n WHERE n.category = 'edu_level' AND n.code = s.edu_level_c) AS education_level,
    (SELECT min(name) FROM code_names n WHERE n.category = 'smoking_tob_use' AND n.code = s.smoking_tob_use_c) AS tobacco_use,
    (SELECT min(name) FROM code_names n WHERE n.category = 'alcohol_use' AND n.code = s.ill_drug_user_c) AS drug_use,
    o.ob_gravidity, CAST(o.ob_parity - 1 AS INTEGER) AS ob_parity, CAST(o.ob_premature - c.preterm AS INTEGER) AS ob_premature
FROM cohort c
JOIN patients p ON p.pat_id = c.pat_id
LEFT JOIN soc s ON s.pat_enc_csn_id = c.pat_enc_csn_id AND s.rn = 1
LEFT JOIN obh o ON o.pat_enc_csn_id = c.pat_enc_csn_id AND o.rn = 1
