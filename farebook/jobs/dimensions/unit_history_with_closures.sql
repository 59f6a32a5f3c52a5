WITH absences AS (
    SELECT unit_code, unnest((SELECT list(DISTINCT snapshot_date) FROM clean_units)) AS day
    FROM (SELECT DISTINCT unit_code FROM clean_units)
    EXCEPT
    SELECT unit_code, snapshot_date FROM unit_snapshots
),
steps AS (
    SELECT
        *,
        (
            SELECT min(day)
            FROM absences AS a
            WHERE a.unit_code = u.unit_code AND day > u.snapshot_date
        ) AS next_absence
    FROM clean_units AS u
),
starts AS (
    SELECT *
    FROM steps
    WINDOW timeline AS (PARTITION BY unit_code ORDER BY snapshot_date)
    QUALIFY state IS DISTINCT FROM lag(state) OVER timeline
        OR lag(next_absence) OVER timeline < snapshot_date
)
SELECT
    unit_code,
    snapshot_date AS valid_from,
    least(next_start, next_absence) - 1 AS valid_to,
    unit_name,
    region,
    cost_center,
    CASE valid_to + 1 WHEN next_start THEN 'changed' WHEN next_absence THEN 'removed' END
        AS end_reason
FROM (
    SELECT *, lead(snapshot_date) OVER (PARTITION BY unit_code ORDER BY snapshot_date) AS next_start
    FROM starts
)
