WITH opened AS (
    SELECT p.*, c.sk_unit AS replaces
    FROM pending_units AS p
    LEFT JOIN current_unit_versions AS c USING (unit_code)
    WHERE p.snapshot_date = (SELECT min(snapshot_date) FROM pending_units)
        AND (c.valid_from IS NULL OR p.snapshot_date > c.valid_from)
        AND p.state IS DISTINCT FROM c.state
)
SELECT
    unit_code, 'open' AS merge_action, NULL::BIGINT AS stored_sk, unit_name, region, cost_center,
    snapshot_date AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM opened
UNION ALL
SELECT
    v.unit_code, 'expire', v.sk_unit, v.unit_name, v.region, v.cost_center,
    v.valid_from, o.snapshot_date - 1, false
FROM unit_versions AS v
JOIN opened AS o ON o.replaces = v.sk_unit
