WITH held AS (
    SELECT *, unit_name IS NULL OR region IS NULL OR cost_center IS NULL AS is_broken
    FROM unit_snapshots
    QUALIFY row_number() OVER (
        PARTITION BY unit_code, snapshot_date ORDER BY is_broken, ingested_at DESC, record_id DESC
    ) = 1
)
SELECT
    unit_code,
    snapshot_date,
    l.source_file,
    l.line_no,
    h.record_id AS held_record_id,
    concat_ws(
        ',',
        CASE WHEN l.unit_name IS DISTINCT FROM h.unit_name THEN 'unit_name' END,
        CASE WHEN l.region IS DISTINCT FROM h.region THEN 'region' END,
        CASE WHEN l.cost_center IS DISTINCT FROM h.cost_center THEN 'cost_center' END
    ) AS changed_columns,
    h.is_broken AS fills_gap
FROM clean_landed_units AS l
JOIN held AS h USING (unit_code, snapshot_date)
WHERE changed_columns != ''
