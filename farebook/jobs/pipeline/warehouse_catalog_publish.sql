WITH days AS (SELECT count(*) AS trips FROM first_trips GROUP BY event_date)
SELECT
    table_name,
    stored::BIGINT AS rows_by_name,
    stored::BIGINT AS rows_in_folder,
    date_partitions
FROM (
    SELECT
        unnest(['silver.daily_trips', 'gold.fact_trips']) AS table_name,
        (SELECT coalesce(sum(trips), 0) FROM days) AS stored,
        (SELECT count(*) FROM days) AS date_partitions
    UNION ALL SELECT 'bronze.daily_trips', count(*), NULL FROM daily_trips
    UNION ALL SELECT 'bronze.dim_unit_snapshots', count(*), NULL FROM unit_snapshots
    UNION ALL SELECT 'silver.dim_unit', count(*), NULL FROM clean_units
    UNION ALL SELECT 'gold.dim_unit', count(*), NULL FROM unit_history
    UNION ALL
    SELECT 'control.processed_snapshots', count(DISTINCT snapshot_date), NULL FROM clean_units
)
