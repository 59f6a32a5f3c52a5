SELECT
    event_date,
    unit_code,
    count(*) AS trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total,
    max(ingested_at) AS last_ingested_at
FROM first_trips
GROUP BY event_date, unit_code
