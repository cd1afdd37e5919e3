-- Per encounter and measure: distinct rows, first and last value by entry time, numeric range.
WITH f AS (SELECT DISTINCT * FROM flowsheet_values WHERE pat_enc_csn_id IS NOT NULL AND entry_time IS NOT NULL),
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY pat_enc_csn_id, flo_meas_id ORDER BY entry_time, line, meas_value ASC NULLS FIRST) AS rn,
        row_number() OVER (PARTITION BY pat_enc_csn_id, flo_meas_id ORDER BY entry_time DESC, line DESC, meas_value DESC NULLS LAST) AS rrn,
        CASE WHEN regexp_full_match(meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(meas_value) AS DOUBLE) END AS x
    FROM f
)
SELECT pat_enc_csn_id, flo_meas_id, count(*) AS n_rows,
    min(CASE WHEN rn = 1 THEN meas_value END) AS first_value,
    min(CASE WHEN rrn = 1 THEN meas_value END) AS last_value,
    min(x) AS min_number, max(x) AS max_number
FROM r GROUP BY pat_enc_csn_id, flo_meas_id
