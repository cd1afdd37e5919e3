-- Total amount per encounter and medication over the whole stay, from the dose segments of every order.
WITH mar AS (
    SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY taken_time, line) AS rn
    FROM (SELECT DISTINCT * FROM medication_admins WHERE medinfo IS NOT NULL AND taken_time IS NOT NULL)
),
s AS (
    SELECT st.pat_enc_csn_id, st.medication_id, st.infusion_rate AS rate, st.sig, st.medinfo.conc_name_c AS conc, st.taken_time,
        CASE WHEN nx.taken_time IS NOT NULL THEN nx.taken_time
             WHEN st.order_end_time > st.taken_time THEN st.order_end_time ELSE st.taken_time END AS stop_time
    FROM mar st LEFT JOIN mar nx ON nx.order_med_id = st.order_med_id AND nx.rn = st.rn + 1
    WHERE st.mar_action_c IN ('1', '6', '7', '9', '12', '13', '114', '117', '124', '143', '144', '145')
),
a AS (
    SELECT pat_enc_csn_id, medication_id,
        CASE WHEN rate IS NULL THEN CAST(sig AS DECIMAL(38,6)) * 60
             ELSE CAST(rate AS DECIMAL(38,6)) * date_diff('minute', taken_time, stop_time)
                  * CASE WHEN conc = 37 THEN 100 WHEN conc = 81 THEN 2 WHEN conc = 83 THEN 0.06 ELSE 1 END END AS a60
    FROM s
)
SELECT a.pat_enc_csn_id, a.medication_id,
    (SELECT min(generic_name) FROM medication_catalog m WHERE m.medication_id = a.medication_id) AS generic_name,
    count(*) AS n_segments, CAST(round(sum(a60) / 60, 4) AS DECIMAL(38,4)) AS total_amount
FROM a GROUP BY a.pat_enc_csn_id, a.medication_id
