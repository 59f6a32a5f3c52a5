-- The unit versions that all clean snapshots imply.
SELECT
    unit_code,
    unit_name,
    region,
    cost_center,
    sha256(concat_ws('||', unit_name, region, cost_center)) AS content_hash,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (PARTITION BY unit_code ORDER BY snapshot_date) - 1 AS valid_to,
    lead(snapshot_date) OVER (PARTITION BY unit_code ORDER BY snapshot_date) IS NULL AS is_current
FROM (
    SELECT *
    FROM clean_units
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY unit_code ORDER BY snapshot_date)
)
