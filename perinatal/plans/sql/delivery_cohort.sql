-- Delivery cohort: one row per delivery stay in the study window, every column a minimum over the stay's records.
SELECT
    m.pat_id,
    m.pat_mrn_id,
    d.delivery_date_csn AS pat_enc_csn_id,
    min(d.ob_del_preg_epi_id) AS pregnancy_episode,
    min(d.summary_block_id) AS delivery_episode_id,
    min(date_diff('year', m.birth_date, d.ob_delivery_date)
        - CASE WHEN m.birth_date + to_years(CAST(date_diff('year', m.birth_date, d.ob_delivery_date) AS INTEGER)) > d.ob_delivery_date
               THEN 1 ELSE 0 END)::INTEGER AS pat_age,
    min(coalesce(b.birth_date, d.ob_del_birth_dttm)) AS ob_delivery_date,
    min(d.ob_hx_gest_age) AS gest_age_days_total,
    min(CAST(floor(d.ob_hx_gest_age / 7) AS INTEGER)) AS gest_age_weeks,
    min(d.ob_hx_gest_age % 7)::INTEGER AS gest_age_days,
    min(b.ped_gest_age) AS ped_gest_age,
    min(CASE WHEN d.ob_hx_outcome_c = 3 THEN 1 ELSE 0 END)::INTEGER AS preterm,
    min(CASE WHEN h.financial_class IN ('1', '8', '10', '13', '103', '104', '108') THEN 'Private'
             WHEN h.financial_class IN ('2', '3', '6', '7', '11', '100', '102', '105', '106', '109') THEN 'Government'
             WHEN h.financial_class IN ('5', '9', '12', '101') THEN 'Other'
             WHEN h.financial_class = '4' THEN 'Uninsured' END) AS insurance,
    min(d.ob_del_blood_loss) AS ob_del_blood_loss,
    min(h.hosp_admsn_time) AS hosp_admsn_time,
    min(h.hosp_disch_time) AS hosp_disch_time
FROM deliveries d
JOIN hospital_stays h ON h.pat_enc_csn_id = d.delivery_date_csn
JOIN patients m ON m.pat_id = h.pat_id
LEFT JOIN patients b ON b.pat_id = d.ob_delivery_baby_id
WHERE d.ob_del_epis_type_c = 10
  AND d.ob_delivery_date >= DATE '2023-07-06' AND d.ob_delivery_date < DATE '2024-02-01'
GROUP BY m.pat_id, m.pat_mrn_id, d.delivery_date_csn
