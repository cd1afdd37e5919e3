-- Earlier inpatient or observation stays linked to the pregnancy episode of each cohort delivery.
WITH cohort AS (/*cohort*/),
links AS (SELECT DISTINCT pat_enc_csn_id, hosp_admsn_time, adt_pat_class_c, adt_patient_stat_c, unnest(episode_ids) AS episode_id FROM hospital_stays)
SELECT DISTINCT c.pat_id, c.pat_enc_csn_id AS delivery_csn, l.pat_enc_csn_id, l.hosp_admsn_time
FROM cohort c
JOIN links l ON l.episode_id = c.pregnancy_episode AND l.pat_enc_csn_id <> c.pat_enc_csn_id
WHERE l.adt_pat_class_c IN ('101', '104') AND l.adt_patient_stat_c <> 6 AND l.hosp_admsn_time < c.hosp_admsn_time
