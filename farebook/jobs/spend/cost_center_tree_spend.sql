WITH RECURSIVE parents AS (
    SELECT event_date, cost_center, parent_cost_center
    FROM (SELECT DISTINCT event_date FROM first_trips)
    JOIN cost_center_snapshots ON snapshot_date <= event_date
    QUALIFY row_number() OVER (
        PARTITION BY event_date, cost_center
        ORDER BY snapshot_date DESC, ingested_at DESC, record_id DESC
    ) = 1
),
charged AS (
    SELECT trip_uuid, event_date, fare, cost_center AS own, cost_center
    FROM attributed_trips
    WHERE cost_center IS NOT NULL
    UNION
    SELECT trip_uuid, event_date, fare, own, parent_cost_center
    FROM charged
    JOIN parents USING (event_date, cost_center)
    WHERE parent_cost_center IS NOT NULL
)
SELECT
    cost_center,
    count(*) FILTER (own = cost_center) AS own_trips,
    count(*) AS total_trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS total_fare
FROM charged
GROUP BY cost_center
