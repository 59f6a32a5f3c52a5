WITH dates AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM clean_units)
),
earlier AS (
    SELECT d.snapshot_date, u.unit_code, u.state
    FROM dates AS d
    JOIN clean_units AS u ON u.snapshot_date = d.previous_date
)
SELECT
    snapshot_date,
    previous_date,
    count(u.state) AS units,
    count(*) FILTER (e.state IS NULL) AS added_units,
    count(*) FILTER (u.state != e.state) AS changed_units,
    count(*) FILTER (u.state = e.state) AS unchanged_units,
    count(*) FILTER (u.state IS NULL) AS removed_units
FROM clean_units AS u
FULL JOIN earlier AS e USING (snapshot_date, unit_code)
JOIN dates USING (snapshot_date)
GROUP BY ALL
