-- The latest row for each employee and snapshot date.
SELECT *, [home_unit_code, job_grade, manager_id] AS state
FROM employee_snapshots
WHERE employee_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY employee_id, snapshot_date ORDER BY ingested_at DESC, record_id DESC
) = 1
