-- Per measure: values that read as numbers, those that do not, and the most frequent non-number (ties to the smallest text).
WITH f AS (
    SELECT flo_meas_id, meas_value,
        CASE WHEN meas_value IS NULL THEN 'null' WHEN regexp_full_match(meas_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN 'numeric' ELSE 'other' END AS kind
    FROM flowsheet_values
),
o AS (
    SELECT flo_meas_id, meas_value, count(*) AS n,
        row_number() OVER (PARTITION BY flo_meas_id ORDER BY count(*) DESC, meas_value) AS rn
    FROM f WHERE kind = 'other' GROUP BY flo_meas_id, meas_value
)
SELECT f.flo_meas_id, count(*) AS n_rows,
    count(*) FILTER (WHERE kind = 'null') AS n_null,
    count(*) FILTER (WHERE kind = 'numeric') AS n_numeric,
    count(*) FILTER (WHERE kind = 'other') AS n_other,
    (SELECT meas_value FROM o WHERE o.flo_meas_id = f.flo_meas_id AND rn = 1) AS top_other
FROM f GROUP BY f.flo_meas_id
