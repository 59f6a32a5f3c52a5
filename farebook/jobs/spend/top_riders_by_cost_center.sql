SELECT
    month_start,
    cost_center,
    (
        row_number() OVER (
            PARTITION BY month_start, cost_center ORDER BY coalesce(sum(fare), 0) DESC, employee_id
        )
    )::INTEGER AS rider_rank,
    employee_id,
    count(*) AS trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total
FROM attributed_trips
WHERE cost_center IS NOT NULL AND employee_id IS NOT NULL
GROUP BY month_start, cost_center, employee_id
QUALIFY rider_rank <= 5
