WITH cells AS (
    SELECT
        unit_code,
        snapshot_date,
        unnest(['unit_name', 'region', 'cost_center']) AS attribute_name,
        unnest(state) AS new_value
    FROM clean_units
),
steps AS (
    SELECT
        *,
        lag(snapshot_date) OVER timeline AS previous_date,
        lag(new_value) OVER timeline AS old_value
    FROM cells
    WINDOW timeline AS (PARTITION BY unit_code, attribute_name ORDER BY snapshot_date)
)
SELECT
    unit_code, snapshot_date, attribute_name, previous_date, old_value, new_value,
    nfc_normalize(lower(trim(old_value, ' '))) = nfc_normalize(lower(trim(new_value, ' ')))
        AS is_cosmetic,
    EXISTS (
        SELECT 1
        FROM cells AS c
        WHERE c.unit_code = s.unit_code
            AND c.attribute_name = s.attribute_name
            AND c.new_value = s.new_value
            AND c.snapshot_date < s.snapshot_date
    ) AS is_reversal
FROM steps AS s
WHERE old_value != new_value
