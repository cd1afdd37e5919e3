-- Current version of each lab order component: greatest line, then latest result time, then greater value.
WITH d AS (SELECT DISTINCT order_proc_id, component_id, pat_id, pat_enc_csn_id, proc_id, order_inst, order_status_c, ord_value, result_time, line FROM lab_results),
r AS (
    SELECT *, row_number() OVER (PARTITION BY order_proc_id, component_id
        ORDER BY line DESC NULLS LAST, result_time DESC NULLS LAST, ord_value DESC NULLS LAST,
                 pat_id DESC NULLS LAST, pat_enc_csn_id DESC NULLS LAST, proc_id DESC NULLS LAST,
                 order_inst DESC NULLS LAST, order_status_c DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY order_proc_id, component_id) AS n_versions
    FROM d
)
SELECT order_proc_id, component_id, pat_id, pat_enc_csn_id, proc_id, order_inst, order_status_c, ord_value, result_time, line, n_versions
FROM r WHERE rn = 1
