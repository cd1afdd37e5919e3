-- Row numbers of each cohort stay's distinct flowsheet values per measure, from the first and from the last entry.
WITH cohort AS (/*cohort*/),
f AS (SELECT DISTINCT * FROM flowsheet_values WHERE entry_time IS NOT NULL AND pat_enc_csn_id IN (SELECT pat_enc_csn_id FROM cohort))
SELECT pat_enc_csn_id, flo_meas_id, entry_time, line, meas_value, recorded_time,
    CAST(row_number() OVER (PARTITION BY pat_enc_csn_id, flo_meas_id ORDER BY entry_time, line, meas_value ASC NULLS FIRST, recorded_time, fsd_id, pat_id) AS INTEGER) AS row_num,
    CAST(row_number() OVER (PARTITION BY pat_enc_csn_id, flo_meas_id ORDER BY entry_time DESC, line DESC, meas_value DESC NULLS LAST, recorded_time DESC, fsd_id DESC, pat_id DESC) AS INTEGER) AS rev_row_num
FROM f
