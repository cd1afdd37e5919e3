-- Labor and postpartum lengths per cohort stay, elapsed and in calendar boundaries.
WITH cohort AS (/*cohort*/)
SELECT pat_enc_csn_id,
    CAST(floor(epoch_us(ob_delivery_date - hosp_admsn_time) / 60000000.0) AS BIGINT) AS labor_minutes,
    CAST(date_diff('hour', hosp_admsn_time, ob_delivery_date) AS BIGINT) AS labor_hour_boundaries,
    CAST(floor(epoch_us(hosp_disch_time - ob_delivery_date) / 60000000.0) AS BIGINT) AS postpartum_minutes,
    CAST(date_diff('day', ob_delivery_date, hosp_disch_time) AS INTEGER) AS postpartum_day_boundaries
FROM cohort
