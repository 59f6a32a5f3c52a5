SELECT
    t.trip_uuid, t.event_date, t.unit_code, t.fare_value, t.ingested_at, u.snapshot_date,
    u.cost_center, u.unit_name, u.region
FROM first_trips AS t
LEFT JOIN valid_units AS u
    ON u.unit_code = t.unit_code
    AND u.snapshot_date <= t.event_date
    AND u.ingested_at <= t.ingested_at
QUALIFY row_number() OVER (
    PARTITION BY t.trip_uuid ORDER BY u.snapshot_date DESC, u.ingested_at DESC, u.record_id DESC
) = 1
