-- Each patient's distinct diagnosis codes with first and last dates, distinct entries and sources seen.
WITH d AS (SELECT DISTINCT pat_id, source, pat_enc_csn_id, dx_id, entry_date, unnest(list_distinct(icd10_codes)) AS icd10_code FROM diagnosis_entries)
SELECT pat_id, icd10_code, min(entry_date) AS first_date, max(entry_date) AS last_date, count(*) AS n_entries,
    list_sort(list_distinct(list(source))) AS sources
FROM d GROUP BY pat_id, icd10_code
