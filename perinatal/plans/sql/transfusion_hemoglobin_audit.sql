-- the nearest result on either side by a correlated subquery over all of the patient's results
WITH u AS (
  SELECT pat_id, pat_enc_csn_id, blood_unit_num, min(blood_start_instant) AS started
  FROM blood_units
  WHERE proc_id = 58666 AND order_status_c <> 4 AND future_or_stand IS NULL AND blood_start_instant IS NOT NULL
  GROUP BY ALL
), h AS (
  SELECT pat_id, result_time, order_inst, line, CAST(trim(ord_value) AS DOUBLE) AS v
  FROM lab_results
  WHERE component_id IN (93, 10624, 10477, 4570) AND regexp_full_match(ord_value, ' *[+-]?[0-9]+([.][0-9]*)? *')
), b AS (
  SELECT u.pat_id, u.pat_enc_csn_id, u.blood_unit_num, h.result_time, h.v,
         row_number() OVER (PARTITION BY u.pat_id, u.pat_enc_csn_id, u.blood_unit_num
                            ORDER BY h.result_time DESC, h.order_inst DESC, h.line DESC, h.v DESC) AS k
  FROM u JOIN h ON u.pat_id = h.pat_id AND h.result_time <= u.started AND h.result_time >= u.started - INTERVAL 24 HOURS
), a AS (
  SELECT u.pat_id, u.pat_enc_csn_id, u.blood_unit_num, h.result_time, h.v,
         row_number() OVER (PARTITION BY u.pat_id, u.pat_enc_csn_id, u.blood_unit_num
                            ORDER BY h.result_time, h.order_inst DESC, h.line DESC, h.v DESC) AS k
  FROM u JOIN h ON u.pat_id = h.pat_id AND h.result_time > u.started AND h.result_time <= u.started + INTERVAL 24 HOURS
)
SELECT u.*, b.result_time AS before_time, b.v AS hemoglobin_before, a.result_time AS after_time, a.v AS hemoglobin_after
FROM u
LEFT JOIN b ON b.k = 1 AND (u.pat_id, u.pat_enc_csn_id, u.blood_unit_num) = (b.pat_id, b.pat_enc_csn_id, b.blood_unit_num)
LEFT JOIN a ON a.k = 1 AND (u.pat_id, u.pat_enc_csn_id, u.blood_unit_num) = (a.pat_id, a.pat_enc_csn_id, a.blood_unit_num)
