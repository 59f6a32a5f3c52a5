SELECT
    trip_uuid,
    event_date,
    unit_code,
    fare_value,
    CASE
        WHEN unit_code IS NULL THEN 'no_unit_code'
        WHEN event_date IS NULL THEN 'no_event_date'
        WHEN first_valid_from IS NULL THEN 'unknown_unit'
        ELSE 'before_first_version'
    END AS reason,
    first_valid_from
FROM attributed_trips
LEFT JOIN (
    SELECT unit_code, min(snapshot_date) AS first_valid_from FROM clean_units GROUP BY unit_code
) USING (unit_code)
WHERE snapshot_date IS NULL
