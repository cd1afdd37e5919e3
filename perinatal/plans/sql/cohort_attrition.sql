-- each rule as a column, then the counts of the rows that pass the first k of them
WITH r AS (
  SELECT delivery_date_csn,
         coalesce(ob_del_epis_type_c = 10, false) AS r2,
         coalesce(ob_delivery_date >= '2023-07-06' AND ob_delivery_date < '2024-02-01', false) AS r3,
         delivery_date_csn IN (SELECT pat_enc_csn_id FROM hospital_stays) IS TRUE AS r4,
         delivery_date_csn IN (SELECT pat_enc_csn_id FROM hospital_stays WHERE pat_id IN (SELECT pat_id FROM patients)) IS TRUE AS r5
  FROM deliveries
), s AS (
  SELECT 1 AS step, 'all_records' AS step_name, count(*) AS records, count(DISTINCT delivery_date_csn) AS stays FROM r
  UNION ALL SELECT 2, 'delivery_episodes', count(*), count(DISTINCT delivery_date_csn) FROM r WHERE r2
  UNION ALL SELECT 3, 'in_study_window', count(*), count(DISTINCT delivery_date_csn) FROM r WHERE r2 AND r3
  UNION ALL SELECT 4, 'with_stay', count(*), count(DISTINCT delivery_date_csn) FROM r WHERE r2 AND r3 AND r4
  UNION ALL SELECT 5, 'with_mother', count(*), count(DISTINCT delivery_date_csn) FROM r WHERE r2 AND r3 AND r4 AND r5
)
SELECT step, step_name, records, stays, coalesce(lag(records) OVER (ORDER BY step) - records, 0) AS removed_records FROM s
