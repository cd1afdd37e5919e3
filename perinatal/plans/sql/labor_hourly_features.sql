-- What was known at each full hour from admission to delivery: every hour looks up all earlier facts anew.
WITH cohort AS (/*cohort*/),
g AS (
    SELECT pat_id, pat_enc_csn_id, hour_no, hosp_admsn_time + to_hours(hour_no) AS t
    FROM (SELECT *, unnest(range(0, date_sub('hour', hosp_admsn_time, ob_delivery_date) + 1)) AS hour_no
          FROM cohort WHERE hosp_admsn_time <= ob_delivery_date)
),
f AS (
    SELECT pat_enc_csn_id, flo_meas_id, entry_time,
        CASE WHEN regexp_full_match(meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
             THEN CAST(round(CAST(trim(meas_value) AS DECIMAL(38,10)), 0) AS DECIMAL(18,0)) END AS num,
        CASE WHEN strpos(meas_value, '/') > 0 AND regexp_full_match(left(meas_value, strpos(meas_value, '/') - 1), ' *[0-9]+ *')
             THEN TRY_CAST(trim(left(meas_value, strpos(meas_value, '/') - 1)) AS INTEGER) END AS sbp
    FROM flowsheet_values WHERE flo_meas_id IN ('5', '6', '8', '10')
),
vitals AS (
    SELECT g.pat_enc_csn_id, g.hour_no,
        max(CASE WHEN flo_meas_id = '8' THEN num END) AS max_pulse, min(CASE WHEN flo_meas_id = '5' THEN sbp END) AS min_sbp,
        max(CASE WHEN flo_meas_id = '6' THEN num END) AS max_temp, min(CASE WHEN flo_meas_id = '10' THEN num END) AS min_o2sat
    FROM g JOIN f ON f.pat_enc_csn_id = g.pat_enc_csn_id AND f.entry_time <= g.t GROUP BY ALL
),
r AS (
    SELECT g.pat_enc_csn_id, g.hour_no, l.component_id IN (93, 10624, 10477, 4570) AS is_hemoglobin, CAST(trim(l.ord_value) AS DOUBLE) AS x,
        row_number() OVER (PARTITION BY g.pat_enc_csn_id, g.hour_no, l.component_id IN (93, 10624, 10477, 4570)
            ORDER BY l.result_time DESC, l.order_inst DESC, l.line DESC NULLS LAST, CAST(trim(l.ord_value) AS DOUBLE) DESC) AS rn
    FROM g JOIN lab_results l ON l.pat_id = g.pat_id AND l.order_inst <= g.t AND l.result_time <= g.t AND date_diff('month', l.order_inst, g.t) <= 1
    WHERE l.component_id IN (93, 10624, 10477, 4570, 1577116, 10640)
      AND regexp_full_match(l.ord_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
),
labs AS (
    SELECT pat_enc_csn_id, hour_no, max(CASE WHEN is_hemoglobin THEN x END) AS hemoglobin, max(CASE WHEN NOT is_hemoglobin THEN x END) AS platelet
    FROM r WHERE rn = 1 GROUP BY ALL
),
mar AS (
    SELECT *, lead(taken_time) OVER (PARTITION BY order_med_id ORDER BY taken_time NULLS FIRST, line NULLS FIRST) AS next_time FROM medication_admins
),
s AS (
    SELECT g.pat_enc_csn_id, g.hour_no, m.medication_id, c.generic_name, m.sig, m.infusion_rate AS rate, m.medinfo.conc_name_c AS conc,
        date_diff('minute', m.taken_time, CASE WHEN m.next_time < g.t THEN m.next_time
            WHEN m.order_end_time < g.t AND m.order_end_time > m.taken_time THEN m.order_end_time ELSE g.t END) AS minutes
    FROM g JOIN mar m ON m.pat_enc_csn_id = g.pat_enc_csn_id AND m.taken_time <= g.t JOIN medication_catalog c USING (medication_id)
    WHERE m.medinfo IS NOT NULL AND m.mar_action_c IN ('1', '6', '7', '9', '12', '13', '114', '117', '124', '143', '144', '145')
      AND (lower(c.generic_name) LIKE 'oxytocin%' OR m.medication_id = 126576)
),
a AS (
    SELECT *, CASE WHEN rate IS NULL THEN CAST(sig AS DECIMAL(38,6)) * 60
        ELSE CAST(rate AS DECIMAL(38,6)) * minutes * CASE WHEN conc = 37 THEN 100 WHEN conc = 81 THEN 2 WHEN conc = 83 THEN 0.06 ELSE 1 END END AS a60
    FROM s
),
doses AS (
    SELECT pat_enc_csn_id, hour_no,
        CAST(round(sum(CASE WHEN lower(generic_name) LIKE 'oxytocin%' THEN a60 END) / 60, 4) AS DECIMAL(38,4)) AS oxytocin_total,
        CAST(round(sum(CASE WHEN medication_id = 126576 THEN a60 END) / 60, 4) AS DECIMAL(38,4)) AS magnesium_total
    FROM a GROUP BY ALL
)
SELECT pat_enc_csn_id, CAST(hour_no AS INTEGER) AS hour_no, t AS as_of, max_pulse, min_sbp, max_temp, min_o2sat, hemoglobin, platelet,
    oxytocin_total, magnesium_total
FROM g LEFT JOIN vitals USING (pat_enc_csn_id, hour_no) LEFT JOIN labs USING (pat_enc_csn_id, hour_no) LEFT JOIN doses USING (pat_enc_csn_id, hour_no)
