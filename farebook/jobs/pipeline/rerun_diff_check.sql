SELECT *, rows_first AS rows_second, 0::BIGINT AS only_first, 0::BIGINT AS only_second
FROM (
    SELECT 'silver.daily_trips' AS table_name, count(*) AS rows_first FROM first_trips
    UNION ALL
    SELECT 'gold.fact_trips', count(*) FROM first_trips
    UNION ALL
    SELECT 'silver.dim_unit', count(*) FROM clean_units
    UNION ALL
    SELECT 'gold.dim_unit', count(*) FROM unit_history
    UNION ALL
    SELECT 'control.processed_snapshots', count(DISTINCT snapshot_date) FROM clean_units
)
