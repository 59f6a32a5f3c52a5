WITH punctual AS (
    SELECT *
    FROM valid_units
    WHERE ingested_at::DATE <= snapshot_date + 7
    QUALIFY row_number() OVER (
        PARTITION BY unit_code, snapshot_date ORDER BY ingested_at DESC, record_id DESC
    ) = 1
),
starts AS (
    SELECT *, snapshot_date AS valid_from
    FROM punctual
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY unit_code ORDER BY snapshot_date)
),
old_history AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY unit_code ORDER BY valid_from) - 1 AS valid_to
    FROM starts
)
SELECT
    unit_code,
    valid_from,
    CASE
        WHEN o.unit_name IS NULL THEN 'added'
        WHEN n.unit_name IS NULL THEN 'removed'
        ELSE 'altered'
    END AS change_kind,
    o.valid_to AS old_valid_to,
    n.valid_to AS new_valid_to,
    o.cost_center AS old_cost_center,
    n.cost_center AS new_cost_center
FROM old_history AS o
FULL JOIN unit_history AS n USING (unit_code, valid_from)
WHERE o.valid_to IS DISTINCT FROM n.valid_to
    OR o.state IS DISTINCT FROM [n.unit_name, n.region, n.cost_center]
