SELECT
    (3 - grouping(month_start) - grouping(region) - grouping(cost_center))::INTEGER AS rollup_level,
    month_start,
    region,
    cost_center,
    count(*) AS trips,
    count(DISTINCT employee_id) AS riders,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total
FROM attributed_trips
GROUP BY ROLLUP (month_start, region, cost_center)
HAVING count(*) > 0
