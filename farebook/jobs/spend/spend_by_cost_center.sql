SELECT
    cost_center,
    count(*) AS trips,
    count(DISTINCT unit_code) AS units,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total
FROM attributed_trips
GROUP BY cost_center
