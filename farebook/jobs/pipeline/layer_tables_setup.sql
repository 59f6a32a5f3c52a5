SELECT
    'silver.dim_unit' AS table_name,
    'unit_code,unit_name,region,cost_center,snapshot_date,ingested_at' AS column_names,
    0::BIGINT AS row_count
UNION ALL
SELECT
    'gold.dim_unit',
    'sk_unit,unit_code,unit_name,region,cost_center,content_hash,valid_from,valid_to,is_current',
    count(*)
FROM unit_versions
UNION ALL
SELECT 'control.processed_snapshots', 'snapshot_date,source_table,processed_at', count(*)
FROM processed_snapshots
