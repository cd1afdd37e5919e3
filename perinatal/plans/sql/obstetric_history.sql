-- Per patient: gravidity, prior parity and prior premature births from the latest history linked to a cohort delivery.
WITH cohort AS (/*cohort*/),
cand AS (
    SELECT c.pat_id, c.pat_enc_csn_id, c.ob_delivery_date, h.contact_date, h.ob_gravidity,
        CAST(coalesce(h.ob_parity, 0) - 1 AS INTEGER) AS ob_parity,
        CAST(coalesce(h.ob_premature, 0) - c.preterm AS INTEGER) AS ob_premature
    FROM cohort c LEFT JOIN history_contacts h ON h.pat_id = c.pat_id AND h.hx_link_enc_csn_id = c.pat_enc_csn_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pat_id ORDER BY contact_date DESC NULLS LAST, pat_enc_csn_id ASC,
        ob_gravidity ASC NULLS FIRST, ob_parity ASC NULLS FIRST, ob_premature ASC NULLS FIRST) AS rn
    FROM cand
)
SELECT pat_id, pat_enc_csn_id, ob_delivery_date, contact_date, ob_gravidity, ob_parity, ob_premature
FROM ranked WHERE rn = 1
