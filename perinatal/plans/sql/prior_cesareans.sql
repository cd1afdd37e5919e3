-- Distinct cesarean operating-room logs dated on or before delivery, per cohort stay; 0 when none.
WITH cohort AS (/*cohort*/)
SELECT c.pat_id, c.pat_enc_csn_id,
    CAST(count(DISTINCT s.log_id) AS BIGINT) AS prior_cd_cpt
FROM cohort c
LEFT JOIN surgical_cases s ON s.pat_id = c.pat_id AND s.procedure_date <= c.ob_delivery_date
    AND rtrim(s.cpt_code) IN ('59514', '59515', '59620')
GROUP BY c.pat_id, c.pat_enc_csn_id
