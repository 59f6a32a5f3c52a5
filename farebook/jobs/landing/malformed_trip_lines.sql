SELECT
    source_file,
    line_no,
    line_text,
    CASE
        WHEN surplus < 0 THEN 'too_few_fields'
        WHEN surplus > 0 THEN 'too_many_fields'
        ELSE 'bad_value'
    END AS reason,
    string_agg(name, ',' ORDER BY name) FILTER (surplus = 0) AS bad_columns
FROM trip_cells
WHERE surplus != 0 OR text IS NOT NULL AND (
    name = 'request_date' AND as_date IS NULL
    OR name IN ('pickup_datetime', 'dropoff_datetime') AND as_timestamp IS NULL
    OR name = 'duration_min' AND as_int IS NULL
    OR name IN ('distance_km', 'fare_value') AND as_double IS NULL
)
GROUP BY source_file, line_no, line_text, surplus
