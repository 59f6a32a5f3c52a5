WITH kept AS (
    SELECT *, pickup_datetime::DATE AS event_date
    FROM landed_trips
    WHERE trip_uuid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY arrived_at, source_file, line_no) = 1
),
complete AS (
    SELECT * FROM landed_units WHERE unit_name || region || cost_center IS NOT NULL
)
SELECT
    t.trip_uuid, t.event_date, t.pickup_datetime, t.dropoff_datetime, t.employee_id, t.unit_code,
    t.fare_value, t.distance_km, u.cost_center, u.unit_name, u.region
FROM kept AS t
LEFT JOIN complete AS u ON u.unit_code = t.unit_code AND u.snapshot_date <= t.event_date
QUALIFY row_number() OVER (
    PARTITION BY t.trip_uuid
    ORDER BY u.snapshot_date DESC, u.arrived_at DESC, u.source_file DESC, u.line_no DESC
) = 1
