-- Each trip with its unit's latest clean snapshot up to the day of the trip.
SELECT
    t.* RENAME (cost_center AS typed_cost_center),
    date_trunc('month', t.event_date)::DATE AS month_start,
    u.snapshot_date,
    u.cost_center,
    u.unit_name,
    u.region,
    u.state
FROM first_trips AS t
LEFT JOIN clean_units AS u ON u.unit_code = t.unit_code AND u.snapshot_date <= t.event_date
QUALIFY row_number() OVER (PARTITION BY t.trip_uuid ORDER BY u.snapshot_date DESC) = 1
