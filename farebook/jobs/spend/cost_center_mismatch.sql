SELECT
    cost_center,
    count(*) AS trips,
    count(*) FILTER (typed_cost_center IS NULL) AS missing_trips,
    count(*) FILTER (typed_cost_center = cost_center) AS matching_trips,
    count(*) FILTER (typed_cost_center != cost_center AND held_before) AS stale_trips,
    count(*) FILTER (typed_cost_center != cost_center AND NOT held_before) AS foreign_trips
FROM (
    SELECT
        *,
        EXISTS (
            SELECT 1
            FROM clean_units AS u
            WHERE u.unit_code = t.unit_code
                AND u.cost_center = t.typed_cost_center
                AND u.snapshot_date < t.snapshot_date
        ) AS held_before
    FROM attributed_trips AS t
)
WHERE cost_center IS NOT NULL
GROUP BY cost_center
