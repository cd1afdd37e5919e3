-- The 25 codes carried by the most cohort deliveries before delivery, ties to the smaller code.
WITH cohort AS (/*cohort*/),
d AS (SELECT pat_id, entry_date, unnest(icd10_codes) AS code FROM diagnosis_entries),
c AS (
    SELECT d.code AS icd10_code, count(DISTINCT c.pat_enc_csn_id) AS n_deliveries
    FROM cohort c JOIN d ON d.pat_id = c.pat_id AND d.entry_date < c.ob_delivery_date
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_deliveries DESC, icd10_code) AS INTEGER) AS rank_no, icd10_code, n_deliveries
FROM c ORDER BY n_deliveries DESC, icd10_code LIMIT 25
