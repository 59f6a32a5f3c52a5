WITH dates AS (
    SELECT snapshot_date FROM clean_staff UNION SELECT snapshot_date FROM clean_units
),
days AS (
    SELECT employee_id, unnest((SELECT list(snapshot_date) FROM dates)) AS day
    FROM (SELECT DISTINCT employee_id FROM clean_staff)
),
starts AS (
    SELECT d.employee_id, day, s.home_unit_code, u.cost_center
    FROM days AS d
    ASOF JOIN clean_staff AS s ON s.employee_id = d.employee_id AND day >= s.snapshot_date
    ASOF LEFT JOIN clean_units AS u ON u.unit_code = s.home_unit_code AND day >= u.snapshot_date
    QUALIFY [s.home_unit_code, u.cost_center] IS DISTINCT FROM
        lag([s.home_unit_code, u.cost_center]) OVER (PARTITION BY d.employee_id ORDER BY day)
)
SELECT
    employee_id,
    day AS valid_from,
    lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS valid_to,
    home_unit_code,
    cost_center
FROM starts
