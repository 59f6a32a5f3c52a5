WITH placed AS (
    SELECT
        *,
        lead(valid_from) OVER timeline AS next_start,
        lag([unit_name, region, cost_center]) OVER timeline AS previous_state,
        count(*) FILTER (is_current) OVER (PARTITION BY unit_code) AS current_rows
    FROM unit_versions
    WHERE unit_code IS NOT NULL AND valid_from IS NOT NULL
    WINDOW timeline AS (PARTITION BY unit_code ORDER BY valid_from, sk_unit)
),
checked AS (
    SELECT
        sk_unit,
        unnest([
            CASE WHEN valid_to < valid_from THEN 'inverted' END,
            CASE WHEN coalesce(valid_to, next_start) >= next_start THEN 'overlap' END,
            CASE WHEN next_start - valid_to > 1 THEN 'gap' END,
            CASE
                WHEN [unit_name, region, cost_center] IS NOT DISTINCT FROM previous_state
                    THEN 'redundant'
            END,
            CASE WHEN is_current IS DISTINCT FROM (valid_to IS NULL) THEN 'wrong_flag' END,
            CASE WHEN is_current AND current_rows > 1 THEN 'multiple_current' END,
            CASE WHEN next_start IS NULL AND current_rows = 0 THEN 'no_current' END,
            CASE
                WHEN content_hash IS DISTINCT FROM
                    sha256(concat_ws('||', unit_name, region, cost_center))
                    THEN 'stale_hash'
            END
        ]) AS problem,
        unit_code
    FROM placed
)
SELECT * FROM checked WHERE problem IS NOT NULL
UNION ALL
SELECT sk_unit, 'incomplete', unit_code
FROM unit_versions
WHERE unit_code IS NULL OR valid_from IS NULL
