WITH RECURSIVE managers AS (
    SELECT employee_id, manager_id
    FROM clean_staff
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY snapshot_date DESC) = 1
),
chains AS (
    SELECT employee_id AS member, employee_id AS reached, [employee_id] AS visited FROM managers
    UNION ALL
    SELECT member, manager_id, list_append(visited, manager_id)
    FROM chains
    JOIN managers ON employee_id = reached
    WHERE manager_id IS NOT NULL AND NOT list_contains(visited, manager_id)
),
riders AS (
    SELECT employee_id, count(*) AS rides, sum(fare) AS fare FROM first_trips GROUP BY employee_id
)
SELECT
    reached AS manager_id,
    count(*) AS team_size,
    max(len(visited) - 1)::INTEGER AS team_depth,
    coalesce(sum(rides), 0)::BIGINT AS trips,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fare_total
FROM chains
LEFT JOIN riders ON employee_id = member
WHERE member != reached
GROUP BY reached
