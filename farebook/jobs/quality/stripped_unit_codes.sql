WITH known AS (
    SELECT DISTINCT unit_code AS code FROM unit_snapshots WHERE unit_code IS NOT NULL
),
strays AS (
    SELECT unit_code, count(*) AS trips
    FROM first_trips
    WHERE unit_code IS NOT NULL AND unit_code NOT IN (SELECT code FROM known)
    GROUP BY unit_code
)
SELECT
    unit_code,
    trips,
    count(code) AS candidates,
    CASE WHEN count(code) = 1 THEN min(code) END AS repaired_code
FROM strays
LEFT JOIN known ON nullif(ltrim(trim(code, ' '), '0'), '') = ltrim(trim(unit_code, ' '), '0')
GROUP BY unit_code, trips
