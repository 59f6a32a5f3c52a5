WITH opened AS (
    SELECT p.*, c.sk_unit AS replaces
    FROM pending_units AS p
    LEFT JOIN current_unit_versions AS c USING (unit_code)
    WHERE c.valid_from IS NULL OR p.snapshot_date > c.valid_from
    QUALIFY p.state IS DISTINCT FROM coalesce(
        lag(p.state) OVER (PARTITION BY unit_code ORDER BY snapshot_date), c.state
    )
),
ended AS (
    SELECT replaces AS sk_unit, min(snapshot_date) - 1 AS last_day FROM opened GROUP BY replaces
)
SELECT
    sk_unit AS stored_sk, unit_code, unit_name, region, cost_center, content_hash, valid_from,
    coalesce(last_day, valid_to) AS valid_to,
    CASE WHEN last_day IS NULL THEN is_current ELSE false END AS is_current
FROM unit_versions
LEFT JOIN ended USING (sk_unit)
UNION ALL
SELECT
    NULL, unit_code, unit_name, region, cost_center, sha256(array_to_string(state, '||')),
    snapshot_date,
    lead(snapshot_date) OVER timeline - 1,
    lead(snapshot_date) OVER timeline IS NULL
FROM opened
WINDOW timeline AS (PARTITION BY unit_code ORDER BY snapshot_date)
