-- Group B strep status and latest glucose tolerance results ordered within nine month boundaries before delivery.
WITH cohort AS (/*cohort*/),
l AS (
    SELECT c.pat_id, c.pat_enc_csn_id, r.component_id, r.ord_value,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, r.component_id
                           ORDER BY r.order_inst DESC NULLS LAST, r.result_time DESC NULLS LAST, r.line DESC NULLS LAST,
                                    r.ord_value DESC NULLS LAST) AS row_num
    FROM cohort c JOIN lab_results r ON r.pat_id = c.pat_id
        AND r.order_inst < c.ob_delivery_date AND date_diff('month', r.order_inst, c.ob_delivery_date) <= 9
    WHERE r.component_id IN (13385, 4478, 4573, 4587, 4593)
)
SELECT pat_id, pat_enc_csn_id,
    max(CASE WHEN component_id = 13385 AND lower(rtrim(ord_value)) = 'positive' THEN 1
             WHEN component_id = 13385 AND lower(rtrim(ord_value)) = 'negative' THEN 0 END) AS gbs,
    min(CASE WHEN component_id = 4478 AND row_num = 1 THEN ord_value END) AS glucose_50g,
    min(CASE WHEN component_id = 4573 AND row_num = 1 THEN ord_value END) AS glucose_1h,
    min(CASE WHEN component_id = 4587 AND row_num = 1 THEN ord_value END) AS glucose_2h,
    min(CASE WHEN component_id = 4593 AND row_num = 1 THEN ord_value END) AS glucose_3h
FROM l GROUP BY pat_id, pat_enc_csn_id
