SELECT
    record_id,
    unit_code,
    snapshot_date,
    source_file,
    concat_ws(
        ',',
        CASE WHEN unit_code IS NULL THEN 'unit_code' END,
        CASE WHEN unit_name IS NULL THEN 'unit_name' END,
        CASE WHEN region IS NULL THEN 'region' END,
        CASE WHEN cost_center IS NULL THEN 'cost_center' END,
        CASE WHEN snapshot_date IS NULL THEN 'snapshot_date' END
    ) AS missing_columns,
    EXISTS (
        SELECT 1
        FROM valid_units AS v
        WHERE v.unit_code = s.unit_code AND v.snapshot_date = s.snapshot_date
    ) AS has_valid_copy
FROM unit_snapshots AS s
WHERE missing_columns != ''
