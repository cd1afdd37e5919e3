-- For each delivery stay with an earlier stay of the same mother (any date): the previous stay and whole days since.
WITH s AS (
    SELECT m.pat_id, d.delivery_date_csn AS pat_enc_csn_id, min(coalesce(b.birth_date, d.ob_del_birth_dttm)) AS d_time
    FROM deliveries d
    JOIN hospital_stays h ON h.pat_enc_csn_id = d.delivery_date_csn
    JOIN patients m ON m.pat_id = h.pat_id
    LEFT JOIN patients b ON b.pat_id = d.ob_delivery_baby_id
    WHERE d.ob_del_epis_type_c = 10
    GROUP BY m.pat_id, m.pat_mrn_id, d.delivery_date_csn
),
r AS (
    SELECT *, lag(pat_enc_csn_id) OVER (PARTITION BY pat_id ORDER BY d_time, pat_enc_csn_id) AS previous_csn,
        lag(d_time) OVER (PARTITION BY pat_id ORDER BY d_time, pat_enc_csn_id) AS previous_d
    FROM s WHERE d_time IS NOT NULL
)
SELECT pat_id, pat_enc_csn_id, previous_csn, CAST(floor(epoch_us(d_time - previous_d) / 86400000000.0) AS INTEGER) AS days_since
FROM r WHERE previous_csn IS NOT NULL
