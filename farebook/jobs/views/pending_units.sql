-- The clean unit snapshots whose date the ledger lacks.
SELECT *
FROM clean_units AS u
WHERE NOT EXISTS (
    SELECT 1
    FROM processed_snapshots AS p
    WHERE p.source_table = 'silver.dim_unit' AND p.snapshot_date = u.snapshot_date
)
