WITH both_views AS (
    SELECT month_start, fare, u.cost_center AS booked, t.cost_center AS settled
    FROM attributed_trips AS t
    LEFT JOIN valid_units AS u
        ON u.unit_code = t.unit_code
        AND u.snapshot_date <= t.event_date
        AND u.ingested_at <= t.ingested_at
    QUALIFY row_number() OVER (
        PARTITION BY t.trip_uuid ORDER BY u.snapshot_date DESC, u.ingested_at DESC, u.record_id DESC
    ) = 1
)
SELECT
    month_start,
    booked AS booked_cost_center,
    settled AS final_cost_center,
    count(*) AS trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total
FROM both_views
WHERE booked IS DISTINCT FROM settled
GROUP BY month_start, booked, settled
