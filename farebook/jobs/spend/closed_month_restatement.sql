WITH closed_trips AS (
    SELECT *, last_day(event_date) + 3 AS closes_on FROM first_trips WHERE ingested_at < closes_on
),
both_views AS (
    SELECT true AS closed, date_trunc('month', event_date)::DATE AS month_start, u.cost_center, fare
    FROM closed_trips AS t
    LEFT JOIN valid_units AS u
        ON u.unit_code = t.unit_code
        AND u.snapshot_date <= t.event_date
        AND u.ingested_at < t.closes_on
    QUALIFY row_number() OVER (
        PARTITION BY t.trip_uuid ORDER BY u.snapshot_date DESC, u.ingested_at DESC, u.record_id DESC
    ) = 1
    UNION ALL
    SELECT false, month_start, cost_center, fare FROM attributed_trips WHERE event_date IS NOT NULL
)
SELECT
    month_start,
    cost_center,
    count(*) FILTER (closed) AS closed_trips,
    coalesce(sum(fare) FILTER (closed), 0)::DECIMAL(18, 2) AS closed_fare,
    count(*) FILTER (NOT closed) AS final_trips,
    coalesce(sum(fare) FILTER (NOT closed), 0)::DECIMAL(18, 2) AS final_fare,
    (final_fare - closed_fare)::DECIMAL(18, 2) AS adjustment
FROM both_views
GROUP BY month_start, cost_center
