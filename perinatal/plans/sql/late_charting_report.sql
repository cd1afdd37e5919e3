-- Per measure and recorded day: values filed more than six hours after the time they describe.
SELECT flo_meas_id, CAST(recorded_time AS DATE) AS recorded_day, count(*) AS n_rows,
    count(*) FILTER (WHERE entry_time > recorded_time + INTERVAL 6 HOUR) AS n_late,
    count(*) FILTER (WHERE entry_time IS NULL) AS n_missing_entry,
    max(CAST(floor(epoch_us(entry_time - recorded_time) / 60000000.0) AS BIGINT)) AS max_delay_minutes
FROM flowsheet_values GROUP BY 1, 2
