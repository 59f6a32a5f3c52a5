WITH keys AS (
    SELECT 'daily_trips' AS name, trip_uuid AS key FROM daily_trips
    UNION ALL
    SELECT 'unit_snapshots', unit_code || '/' || snapshot_date FROM unit_snapshots
    UNION ALL
    SELECT 'unit_versions', unit_code || '/' || valid_from FROM unit_versions
    UNION ALL
    SELECT 'processed_snapshots', source_table || '/' || snapshot_date FROM processed_snapshots
)
SELECT
    table_name,
    count(name) AS row_count,
    count(name) - count(key) AS null_key_rows,
    count(DISTINCT key) AS distinct_keys,
    count(key) - count(DISTINCT key) AS surplus_rows,
    count(name) = count(DISTINCT key) AS is_unique
FROM unnest(['daily_trips', 'unit_snapshots', 'unit_versions', 'processed_snapshots'])
    AS checked (table_name)
LEFT JOIN keys ON name = table_name
GROUP BY table_name
