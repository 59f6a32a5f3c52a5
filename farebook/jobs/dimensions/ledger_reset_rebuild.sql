SELECT
    snapshot_date, source_table, processed_at AS kept_processed_at, NULL::BIGINT AS versions_opened
FROM processed_snapshots
WHERE source_table IS DISTINCT FROM 'silver.dim_unit'
UNION ALL
SELECT
    snapshot_date, 'silver.dim_unit', NULL,
    (SELECT count(*) FROM unit_history WHERE valid_from = snapshot_date)
FROM (SELECT DISTINCT snapshot_date FROM clean_units)
