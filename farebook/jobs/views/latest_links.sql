-- The members of each dimension in their last valid row, with the keys that they point at.
WITH units AS (
    SELECT DISTINCT ON (unit_code) * FROM clean_units ORDER BY snapshot_date DESC
),
staff AS (
    SELECT DISTINCT ON (employee_id) * FROM clean_staff ORDER BY snapshot_date DESC
),
centers AS (
    SELECT DISTINCT ON (cost_center) *
    FROM cost_center_snapshots
    WHERE cost_center IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY snapshot_date DESC, ingested_at DESC, record_id DESC
)
SELECT
    'silver.dim_unit' AS source_table, unit_code AS member_key,
    'cost_center' AS link, 'silver.dim_cost_center' AS target_table, cost_center AS target_key
FROM units
UNION ALL
SELECT 'silver.dim_employee', employee_id, 'home_unit_code', 'silver.dim_unit', home_unit_code
FROM staff
UNION ALL
SELECT 'silver.dim_employee', employee_id, 'manager_id', 'silver.dim_employee', manager_id
FROM staff
UNION ALL
SELECT
    'silver.dim_cost_center', cost_center,
    'parent_cost_center', 'silver.dim_cost_center', parent_cost_center
FROM centers
