SELECT
    cost_center AS historic_cost_center,
    current_cost_center,
    count(*) AS trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total,
    cost_center IS DISTINCT FROM current_cost_center AS misattributed
FROM attributed_trips
LEFT JOIN (
    SELECT unit_code, arg_max(cost_center, snapshot_date) AS current_cost_center
    FROM clean_units
    GROUP BY unit_code
) USING (unit_code)
GROUP BY cost_center, current_cost_center
