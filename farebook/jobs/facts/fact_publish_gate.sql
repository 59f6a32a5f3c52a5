WITH copies AS (
    SELECT
        (SELECT count(DISTINCT ingested_at) FROM daily_trips AS d WHERE d.trip_uuid = t.trip_uuid)
            AS loads,
        (
            SELECT greatest(count(*), 1)
            FROM unit_versions AS v
            WHERE v.unit_code = t.unit_code
                AND t.event_date BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
        ) AS versions
    FROM first_trips AS t
),
attempts AS (
    SELECT
        attempt_no,
        coalesce(sum(in_silver), 0)::BIGINT AS silver_rows,
        count(*) FILTER (in_silver > 1) AS silver_doubled,
        coalesce(sum(in_fact), 0)::BIGINT AS fact_rows,
        count(*) FILTER (in_fact > 1) AS fact_doubled
    FROM (VALUES (1), (2), (3)) AS numbers (attempt_no)
    LEFT JOIN (
        SELECT 1 AS attempt_no, 1 AS in_silver, 1 AS in_fact FROM copies
        UNION ALL SELECT 2, loads, loads FROM copies
        UNION ALL SELECT 3, 1, versions FROM copies
    ) USING (attempt_no)
    GROUP BY attempt_no
)
SELECT
    *,
    silver_doubled + fact_doubled = 0 AS passed,
    (SELECT count(*) FROM copies) AS published_rows
FROM attempts
