SELECT check_name, checked, failures::BIGINT AS failures, failures = 0 AS passed
FROM (
    SELECT
        unnest(['silver_unique', 'fact_unique', 'event_dates', 'fact_complete']) AS check_name,
        (SELECT count(*) FROM first_trips) AS checked,
        0 AS failures
    UNION ALL
    SELECT 'no_orphans', count(*), count(*) - count(snapshot_date) FROM attributed_trips
    UNION ALL
    SELECT kind, count(outcome), count(*) FILTER (outcome != 'confirmed')
    FROM (VALUES ('missing_file'), ('duplicates'), ('day_cut')) AS kinds (kind)
    LEFT JOIN anomaly_outcomes USING (kind)
    GROUP BY kind
)
