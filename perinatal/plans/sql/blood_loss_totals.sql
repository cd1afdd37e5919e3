-- Six blood-loss volume sums per cohort stay; values read as decimals and rounded half away from zero.
WITH cohort AS (/*cohort*/),
v AS (
    SELECT c.pat_id, c.pat_enc_csn_id, f.flo_meas_id,
           CASE WHEN regexp_full_match(f.meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
                THEN round(CAST(trim(f.meas_value) AS DECIMAL(38,10)), 0) END AS x
    FROM cohort c JOIN flowsheet_values f ON f.pat_enc_csn_id = c.pat_enc_csn_id
    WHERE f.flo_meas_id IN ('1020001201', '1020006075', '1028605', '1221', '25204', '8605')
)
SELECT pat_id, pat_enc_csn_id,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '1020001201' THEN x END), 0) AS DECIMAL(38,0)) AS iu_tamponade_output,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '1020006075' THEN x END), 0) AS DECIMAL(38,0)) AS vthh_tbl,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '1028605' THEN x END), 0) AS DECIMAL(38,0)) AS bc_tbl,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '1221' THEN x END), 0) AS DECIMAL(38,0)) AS ebl,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '25204' THEN x END), 0) AS DECIMAL(38,0)) AS oncbcn_tp_vol_rm,
    CAST(coalesce(sum(CASE WHEN flo_meas_id = '8605' THEN x END), 0) AS DECIMAL(38,0)) AS tbl
FROM v GROUP BY pat_id, pat_enc_csn_id
