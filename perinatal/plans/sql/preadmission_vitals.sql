-- Latest height, weight and BMI charted for the patient before admission; weight and BMI within one month boundary.
WITH cohort AS (/*cohort*/),
v AS (
    SELECT c.pat_id, c.pat_enc_csn_id, c.hosp_admsn_time, f.flo_meas_id, f.meas_value, f.entry_time,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, f.flo_meas_id
                           ORDER BY f.entry_time DESC NULLS LAST, f.line DESC NULLS LAST, f.meas_value DESC NULLS LAST) AS row_num,
        CASE WHEN regexp_full_match(f.meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
             THEN CAST(round(CAST(trim(f.meas_value) AS DECIMAL(38,10)), 0) AS DECIMAL(18,0)) END AS num
    FROM cohort c JOIN flowsheet_values f ON f.pat_id = c.pat_id
    WHERE f.flo_meas_id IN ('11', '14', '301070') AND f.entry_time < c.hosp_admsn_time
)
SELECT pat_id, pat_enc_csn_id,
    min(CASE WHEN flo_meas_id = '11' AND row_num = 1 THEN meas_value END) AS first_height,
    min(CASE WHEN flo_meas_id = '14' AND row_num = 1 AND date_diff('month', entry_time, hosp_admsn_time) <= 1
             THEN CAST(num * 0.0283495 AS DECIMAL(26,7)) END) AS first_weight,
    min(CASE WHEN flo_meas_id = '301070' AND row_num = 1 AND date_diff('month', entry_time, hosp_admsn_time) <= 1
             THEN meas_value END) AS first_bmi
FROM v GROUP BY pat_id, pat_enc_csn_id
