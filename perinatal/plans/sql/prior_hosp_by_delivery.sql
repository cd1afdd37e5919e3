-- Prior-hospitalization flag keyed by the delivery stay, with the number of distinct earlier stays.
WITH cohort AS (/*cohort*/),
links AS (SELECT DISTINCT pat_enc_csn_id, hosp_admsn_time, adt_pat_class_c, adt_patient_stat_c, unnest(episode_ids) AS episode_id FROM hospital_stays),
prior AS (
    SELECT c.pat_enc_csn_id AS delivery_csn, count(DISTINCT l.pat_enc_csn_id) AS n
    FROM cohort c JOIN links l ON l.episode_id = c.pregnancy_episode AND l.pat_enc_csn_id <> c.pat_enc_csn_id
    WHERE l.adt_pat_class_c IN ('101', '104') AND l.adt_patient_stat_c <> 6 AND l.hosp_admsn_time < c.hosp_admsn_time
    GROUP BY 1
)
SELECT c.pat_enc_csn_id, CASE WHEN p.n > 0 THEN 1 ELSE 0 END AS prior_hosp, CAST(coalesce(p.n, 0) AS BIGINT) AS n_prior_stays
FROM cohort c LEFT JOIN prior p ON p.delivery_csn = c.pat_enc_csn_id
