-- Dose segments of every order: each dosing row paired with the next row of its order.
WITH mar AS (
    SELECT *, row_number() OVER (PARTITION BY order_med_id ORDER BY taken_time, line) AS rn
    FROM (SELECT DISTINCT * FROM medication_admins WHERE medinfo IS NOT NULL AND taken_time IS NOT NULL)
),
s AS (
    SELECT st.order_med_id, st.line, st.taken_time, st.mar_action_c, nx.taken_time AS next_time,
        CASE WHEN nx.taken_time IS NOT NULL THEN nx.taken_time
             WHEN st.order_end_time > st.taken_time THEN st.order_end_time ELSE st.taken_time END AS stop_time,
        st.infusion_rate AS rate, st.sig, st.medinfo.conc_name_c AS conc
    FROM mar st LEFT JOIN mar nx ON nx.order_med_id = st.order_med_id AND nx.rn = st.rn + 1
    WHERE st.mar_action_c IN ('1', '6', '7', '9', '12', '13', '114', '117', '124', '143', '144', '145')
)
SELECT order_med_id, line, taken_time, mar_action_c, next_time, stop_time,
    date_diff('minute', taken_time, stop_time) AS minutes,
    CAST(round(CASE WHEN rate IS NULL THEN CAST(sig AS DECIMAL(38,6)) * 60
                    ELSE CAST(rate AS DECIMAL(38,6)) * date_diff('minute', taken_time, stop_time)
                         * CASE WHEN conc = 37 THEN 100 WHEN conc = 81 THEN 2 WHEN conc = 83 THEN 0.06 ELSE 1 END END / 60, 4)
         AS DECIMAL(38,4)) AS amount
FROM s
