-- As-of lookup: per cohort stay and component, the latest result ordered at or before delivery, with its age.
WITH cohort AS (/*cohort*/),
r AS (
    SELECT c.pat_enc_csn_id, c.ob_delivery_date, l.component_id, l.order_inst, l.result_time, l.ord_value,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, l.component_id
            ORDER BY l.order_inst DESC, l.result_time DESC NULLS LAST, l.line DESC NULLS LAST, l.ord_value DESC NULLS LAST) AS rn
    FROM cohort c JOIN lab_results l ON l.pat_id = c.pat_id AND l.order_inst <= c.ob_delivery_date
)
SELECT pat_enc_csn_id, component_id, order_inst, result_time, ord_value,
    CAST(floor(epoch_us(ob_delivery_date - order_inst) / 3600000000.0) AS BIGINT) AS age_hours
FROM r WHERE rn = 1
