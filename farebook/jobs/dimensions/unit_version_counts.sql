SELECT
    unit_code,
    count(*) AS versions,
    count(*) FILTER (is_current) AS current_versions,
    count(DISTINCT [unit_name, region, cost_center]) AS distinct_states,
    min(valid_from) AS first_valid_from,
    max(valid_from) AS last_valid_from
FROM unit_versions
GROUP BY unit_code
