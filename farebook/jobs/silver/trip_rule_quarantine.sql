SELECT DISTINCT record_id, rule_name, trip_uuid, source_file
FROM (
    SELECT
        *,
        unnest([
            CASE WHEN coalesce(trip_uuid, '') SIMILAR TO ' *' THEN 'no_id' END,
            CASE WHEN coalesce(unit_code, '') SIMILAR TO ' *' THEN 'no_unit' END,
            CASE WHEN pickup_datetime IS NULL THEN 'no_pickup' END,
            CASE WHEN dropoff_datetime < pickup_datetime THEN 'ends_before_start' END,
            CASE WHEN isfinite(fare_value) AND fare_value >= 0 THEN NULL ELSE 'bad_fare' END
        ]) AS rule_name
    FROM daily_trips
)
WHERE rule_name IS NOT NULL
