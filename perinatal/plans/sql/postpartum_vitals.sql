-- Within 24 hours after delivery: highest pulse, lowest systolic pressure, and the number of those values.
WITH cohort AS (/*cohort*/),
f AS (
    SELECT c.pat_enc_csn_id, v.flo_meas_id, v.meas_value,
        CASE WHEN strpos(v.meas_value, '/') > 0 THEN trim(left(v.meas_value, strpos(v.meas_value, '/') - 1)) END AS s
    FROM cohort c JOIN flowsheet_values v ON v.pat_enc_csn_id = c.pat_enc_csn_id
    WHERE v.flo_meas_id IN ('8', '301240', '5')
      AND v.entry_time > c.ob_delivery_date AND v.entry_time <= c.ob_delivery_date + INTERVAL 24 HOUR
)
SELECT pat_enc_csn_id,
    max(CASE WHEN flo_meas_id IN ('8', '301240') AND regexp_full_match(meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(meas_value) AS DOUBLE) END) AS max_pulse,
    min(CASE WHEN flo_meas_id = '5' AND regexp_full_match(s, '[0-9]{1,3}') THEN CAST(s AS INTEGER) END) AS min_sbp,
    count(*) AS n_values
FROM f GROUP BY pat_enc_csn_id
