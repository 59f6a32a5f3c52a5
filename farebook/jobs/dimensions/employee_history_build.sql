SELECT
    sha256(employee_id || strftime(snapshot_date, '%Y-%m-%d')) AS version_key,
    employee_id,
    home_unit_code,
    job_grade,
    manager_id,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER timeline - 1 AS valid_to,
    lead(snapshot_date) OVER timeline IS NULL AS is_current
FROM (
    SELECT *
    FROM clean_staff
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY snapshot_date)
)
WINDOW timeline AS (PARTITION BY employee_id ORDER BY snapshot_date)
