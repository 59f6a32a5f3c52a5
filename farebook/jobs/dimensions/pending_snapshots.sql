WITH pending AS (
    (
        SELECT 'silver.dim_unit' AS source_table, snapshot_date FROM clean_units
        UNION
        SELECT 'silver.dim_employee', snapshot_date FROM clean_staff
        UNION
        SELECT 'silver.dim_cost_center', snapshot_date
        FROM cost_center_snapshots
        WHERE cost_center IS NOT NULL AND snapshot_date IS NOT NULL
    )
    EXCEPT
    SELECT source_table, snapshot_date FROM processed_snapshots
)
SELECT
    *,
    (row_number() OVER (PARTITION BY source_table ORDER BY snapshot_date))::INTEGER AS apply_order,
    EXISTS (
        SELECT 1
        FROM processed_snapshots AS l
        WHERE l.source_table = p.source_table AND l.snapshot_date > p.snapshot_date
    ) AS out_of_order
FROM pending AS p
