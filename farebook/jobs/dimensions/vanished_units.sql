WITH last_rows AS (
    SELECT
        unit_code,
        max(snapshot_date) AS last_seen,
        arg_max(cost_center, snapshot_date) AS cost_center
    FROM clean_units
    GROUP BY unit_code
),
gone AS (
    SELECT
        *,
        (SELECT min(snapshot_date) FROM clean_units WHERE snapshot_date > last_seen)
            AS missing_since
    FROM last_rows
)
SELECT
    g.unit_code,
    last_seen,
    missing_since,
    g.cost_center,
    count(trip_uuid) AS trips_since,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_since
FROM gone AS g
LEFT JOIN first_trips AS t ON t.unit_code = g.unit_code AND t.event_date >= missing_since
WHERE missing_since IS NOT NULL
GROUP BY ALL
