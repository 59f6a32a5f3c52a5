WITH dated AS (
    SELECT
        fare,
        date_trunc('month', event_date)::DATE AS happened,
        date_trunc('month', file_date)::DATE AS filed
    FROM first_trips
    WHERE event_date IS NOT NULL AND file_date IS NOT NULL
),
sides AS (
    SELECT happened AS month_start, true AS by_event, happened != filed AS moved, fare FROM dated
    UNION ALL
    SELECT filed, false, happened != filed, fare FROM dated
)
SELECT
    month_start,
    coalesce(sum(fare) FILTER (by_event), 0)::DECIMAL(18, 2) AS event_fare,
    coalesce(sum(fare) FILTER (NOT by_event), 0)::DECIMAL(18, 2) AS filed_fare,
    count(*) FILTER (by_event AND moved) AS trips_out,
    coalesce(sum(fare) FILTER (by_event AND moved), 0)::DECIMAL(18, 2) AS fare_out,
    count(*) FILTER (NOT by_event AND moved) AS trips_in,
    coalesce(sum(fare) FILTER (NOT by_event AND moved), 0)::DECIMAL(18, 2) AS fare_in,
    (filed_fare - event_fare)::DECIMAL(18, 2) AS gap
FROM sides
GROUP BY month_start
