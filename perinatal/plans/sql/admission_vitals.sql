-- Vital-sign features from a stay's flowsheet values entered by delivery, numbered per measure in both directions.
WITH cohort AS (/*cohort*/),
v AS (
    SELECT c.pat_id, c.pat_enc_csn_id, f.flo_meas_id, f.meas_value, f.entry_time,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, f.flo_meas_id
                           ORDER BY f.entry_time ASC NULLS FIRST, f.line ASC NULLS FIRST, f.meas_value ASC NULLS FIRST) AS row_num,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, f.flo_meas_id
                           ORDER BY f.entry_time DESC NULLS LAST, f.line DESC NULLS LAST, f.meas_value DESC NULLS LAST) AS rev_row_num,
        CASE WHEN regexp_full_match(f.meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
             THEN CAST(round(CAST(trim(f.meas_value) AS DECIMAL(38,10)), 0) AS DECIMAL(18,0)) END AS num,
        CASE WHEN strpos(f.meas_value, '/') > 0 THEN left(f.meas_value, strpos(f.meas_value, '/') - 1) END AS sbp,
        CASE WHEN strpos(f.meas_value, '/') > 0 THEN substr(f.meas_value, strpos(f.meas_value, '/') + 1) END AS dbp
    FROM cohort c JOIN flowsheet_values f ON f.pat_enc_csn_id = c.pat_enc_csn_id
    WHERE f.flo_meas_id IN ('11', '14', '301070', '5', '8', '301240', '9', '10', '6', '12012', '12301', '12302', '12303', '12305', '304005151', '7922')
      AND f.entry_time <= c.ob_delivery_date
),
w AS (
    SELECT *,
        CASE WHEN regexp_full_match(sbp, ' *[0-9]+ *') THEN TRY_CAST(trim(sbp) AS INTEGER) END AS sbp_i,
        CASE WHEN regexp_full_match(dbp, ' *[0-9]+ *') THEN TRY_CAST(trim(dbp) AS INTEGER) END AS dbp_i
    FROM v
)
SELECT pat_id, pat_enc_csn_id,
    min(CASE WHEN flo_meas_id = '11' AND row_num = 1 THEN meas_value END) AS first_height,
    min(CASE WHEN flo_meas_id = '14' AND row_num = 1 THEN CAST(num * 0.0283495 AS DECIMAL(26,7)) END) AS first_weight,
    min(CASE WHEN flo_meas_id = '301070' AND row_num = 1 THEN meas_value END) AS first_bmi,
    min(CASE WHEN flo_meas_id = '5' AND row_num = 1 THEN sbp END) AS first_sbp,
    max(CASE WHEN flo_meas_id = '5' THEN sbp_i END) AS max_sbp,
    min(CASE WHEN flo_meas_id = '5' THEN sbp_i END) AS min_sbp,
    min(CASE WHEN flo_meas_id = '5' AND row_num = 1 THEN dbp END) AS first_dbp,
    max(CASE WHEN flo_meas_id = '5' THEN dbp_i END) AS max_dbp,
    min(CASE WHEN flo_meas_id = '5' THEN dbp_i END) AS in_dbp,
    min(CASE WHEN flo_meas_id = '8' AND row_num = 1 THEN meas_value END) AS first_pulse,
    max(CASE WHEN flo_meas_id = '8' THEN num END) AS max_pulse,
    min(CASE WHEN flo_meas_id = '8' THEN num END) AS min_pulse,
    min(CASE WHEN flo_meas_id = '301240' AND row_num = 1 THEN meas_value END) AS first_hr,
    max(CASE WHEN flo_meas_id = '301240' THEN num END) AS max_hr,
    min(CASE WHEN flo_meas_id = '301240' THEN num END) AS min_hr,
    min(CASE WHEN flo_meas_id = '9' AND row_num = 1 THEN meas_value END) AS first_rr,
    max(CASE WHEN flo_meas_id = '9' THEN num END) AS max_rr,
    min(CASE WHEN flo_meas_id = '9' THEN num END) AS min_rr,
    min(CASE WHEN flo_meas_id = '10' AND row_num = 1 THEN meas_value END) AS first_o2sat,
    max(CASE WHEN flo_meas_id = '10' THEN num END) AS max_o2sat,
    min(CASE WHEN flo_meas_id = '10' THEN num END) AS min_o2sat,
    min(CASE WHEN flo_meas_id = '6' AND row_num = 1 THEN meas_value END) AS first_temp,
    max(CASE WHEN flo_meas_id = '6' THEN num END) AS max_temp,
    min(CASE WHEN flo_meas_id = '6' THEN num END) AS min_temp,
    min(CASE WHEN flo_meas_id = '12012' AND rev_row_num = 1 THEN meas_value END) AS fetal_heart_rate,
    min(CASE WHEN flo_meas_id = '12301' AND rev_row_num = 1 THEN meas_value END) AS dtr_rue,
    min(CASE WHEN flo_meas_id = '12302' AND rev_row_num = 1 THEN meas_value END) AS dtr_lue,
    min(CASE WHEN flo_meas_id = '12303' AND rev_row_num = 1 THEN meas_value END) AS dtr_rle,
    min(CASE WHEN flo_meas_id = '12305' AND rev_row_num = 1 THEN meas_value END) AS dtr_lle,
    min(CASE WHEN flo_meas_id = '304005151' AND rev_row_num = 1 THEN meas_value END) AS respiratory_support,
    min(CASE WHEN flo_meas_id = '7922' AND rev_row_num = 1 THEN meas_value END) AS flow_rate
FROM w GROUP BY pat_id, pat_enc_csn_id
