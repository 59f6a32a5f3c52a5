WITH both_views AS (
    SELECT unit_code, cost_center, valid_from, valid_to, true AS as_stored FROM unit_versions
    UNION ALL
    SELECT unit_code, cost_center, valid_from, valid_to, false FROM repaired_versions
)
SELECT
    v.cost_center,
    count(*) FILTER (as_stored) AS stored_trips,
    coalesce(sum(fare) FILTER (as_stored), 0)::DECIMAL(18, 2) AS stored_fare,
    count(*) FILTER (NOT as_stored) AS repaired_trips,
    coalesce(sum(fare) FILTER (NOT as_stored), 0)::DECIMAL(18, 2) AS repaired_fare,
    (repaired_fare - stored_fare)::DECIMAL(18, 2) AS adjustment
FROM first_trips AS t
JOIN both_views AS v
    ON v.unit_code = t.unit_code
    AND t.event_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
GROUP BY v.cost_center
