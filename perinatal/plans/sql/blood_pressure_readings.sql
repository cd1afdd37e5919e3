-- Every blood-pressure value split at the first '/' into systolic and diastolic numbers, with a parse status.
WITH f AS (
    SELECT *,
        CASE WHEN strpos(meas_value, '/') > 0 THEN trim(left(meas_value, strpos(meas_value, '/') - 1)) END AS s,
        CASE WHEN strpos(meas_value, '/') > 0 THEN trim(substr(meas_value, strpos(meas_value, '/') + 1)) END AS d
    FROM flowsheet_values WHERE flo_meas_id = '5'
),
p AS (
    SELECT *,
        CASE WHEN regexp_full_match(s, '[0-9]{1,3}') THEN CAST(s AS INTEGER) END AS systolic,
        CASE WHEN regexp_full_match(d, '[0-9]{1,3}') THEN CAST(d AS INTEGER) END AS diastolic
    FROM f
)
SELECT fsd_id, line, pat_enc_csn_id, entry_time, meas_value, systolic, diastolic,
    CASE WHEN meas_value IS NULL THEN 'null' WHEN trim(meas_value) = '' THEN 'empty'
         WHEN strpos(meas_value, '/') = 0 THEN 'no_slash'
         WHEN systolic IS NOT NULL AND diastolic IS NOT NULL THEN 'ok' ELSE 'bad_part' END AS status
FROM p
