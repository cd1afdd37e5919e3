-- As-of lookup: per cohort stay and measure, the patient's latest value entered before admission.
WITH cohort AS (/*cohort*/),
r AS (
    SELECT c.pat_enc_csn_id, c.hosp_admsn_time, v.flo_meas_id, v.entry_time, v.meas_value,
        row_number() OVER (PARTITION BY c.pat_enc_csn_id, v.flo_meas_id
            ORDER BY v.entry_time DESC, v.recorded_time DESC NULLS LAST, v.line DESC NULLS LAST, v.meas_value DESC NULLS LAST) AS rn
    FROM cohort c JOIN flowsheet_values v ON v.pat_id = c.pat_id AND v.entry_time < c.hosp_admsn_time
)
SELECT pat_enc_csn_id, flo_meas_id, entry_time, meas_value,
    CAST(date_diff('month', entry_time, hosp_admsn_time) AS INTEGER) AS months_before
FROM r WHERE rn = 1
