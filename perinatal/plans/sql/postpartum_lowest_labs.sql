-- Lowest numeric hemoglobin and hematocrit 4 to 48 hour boundaries after delivery, per stay.
WITH cohort AS (/*cohort*/),
r AS (
    SELECT c.pat_id, c.pat_enc_csn_id, l.component_id, CAST(trim(l.ord_value) AS DOUBLE) AS x
    FROM cohort c JOIN lab_results l ON l.pat_id = c.pat_id
        AND l.result_time > c.ob_delivery_date
        AND date_diff('hour', c.ob_delivery_date, l.result_time) BETWEEN 4 AND 48
    WHERE l.component_id IN (93, 10624, 10477, 4570, 244, 5510, 10629) AND regexp_full_match(l.ord_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
)
SELECT pat_id, pat_enc_csn_id,
    min(CASE WHEN component_id IN (93, 10624, 10477, 4570) THEN x END) AS pp_hemoglobin,
    min(CASE WHEN component_id IN (244, 5510, 10629) THEN x END) AS pp_hematocrit
FROM r GROUP BY pat_id, pat_enc_csn_id
