-- The stored unit versions as one gapless chain per unit.
WITH starts AS (
    SELECT *, [unit_name, region, cost_center] AS state
    FROM unit_versions
    WHERE unit_code IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY sk_unit = max(sk_unit) OVER (PARTITION BY unit_code, valid_from)
),
survivors AS (
    SELECT *
    FROM starts
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY unit_code ORDER BY valid_from)
),
chain AS (
    SELECT
        *,
        sha256(concat_ws('||', unit_name, region, cost_center)) AS digest,
        lead(valid_from) OVER (PARTITION BY unit_code ORDER BY valid_from) - 1 AS last_day
    FROM survivors
)
SELECT
    sk_unit, unit_code, unit_name, region, cost_center, digest AS content_hash, valid_from,
    last_day AS valid_to,
    last_day IS NULL AS is_current,
    c.content_hash IS DISTINCT FROM digest
        OR c.valid_to IS DISTINCT FROM last_day
        OR c.is_current IS DISTINCT FROM (last_day IS NULL) AS repaired
FROM chain AS c
