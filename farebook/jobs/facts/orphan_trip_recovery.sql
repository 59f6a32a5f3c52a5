WITH known AS (
    SELECT DISTINCT unit_code AS code, nullif(ltrim(trim(unit_code, ' '), '0'), '') AS bare
    FROM clean_units
),
placed AS (
    SELECT
        *,
        coalesce(
            (SELECT code FROM known WHERE code = unit_code),
            (
                SELECT CASE WHEN count(*) = 1 THEN min(code) END
                FROM known
                WHERE bare = ltrim(trim(unit_code, ' '), '0')
            )
        ) AS matched_code
    FROM attributed_trips
    WHERE snapshot_date IS NULL AND event_date IS NOT NULL
)
SELECT
    p.trip_uuid, p.event_date, p.fare_value, p.unit_code, matched_code, v.valid_from, v.cost_center,
    matched_code != p.unit_code AS code_repaired,
    p.event_date < v.valid_from AS backdated
FROM placed AS p
JOIN unit_history AS v ON v.unit_code = matched_code
QUALIFY row_number() OVER (
    PARTITION BY p.trip_uuid ORDER BY backdated, abs(p.event_date - v.valid_from)
) = 1
