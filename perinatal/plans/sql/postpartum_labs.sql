-- Least hemoglobin and hematocrit text per cohort stay and result time 4 to 48 hour boundaries after delivery.
WITH cohort AS (/*cohort*/)
SELECT c.pat_id, c.pat_enc_csn_id, r.result_time,
    min(CASE WHEN r.component_id IN (93, 10624, 10477, 4570) THEN r.ord_value END) AS pp_hemoglobin,
    min(CASE WHEN r.component_id IN (244, 5510, 10629) THEN r.ord_value END) AS pp_hematocrit
FROM cohort c JOIN lab_results r ON r.pat_id = c.pat_id
    AND r.result_time > c.ob_delivery_date
    AND date_diff('hour', c.ob_delivery_date, r.result_time) >= 4
    AND date_diff('hour', c.ob_delivery_date, r.result_time) <= 48
GROUP BY c.pat_id, c.pat_enc_csn_id, r.result_time
