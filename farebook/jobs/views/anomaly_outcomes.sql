-- Each kind and date of anomaly that bronze shows or people reported, with its outcome.
WITH findings AS (
    SELECT 'missing_file' AS kind, day AS anomaly_date
    FROM due_days
    ANTI JOIN trip_records ON file_date = day
    UNION
    SELECT 'duplicates', file_date
    FROM trip_records
    WHERE file_date IS NOT NULL
    GROUP BY source_file, file_date
    HAVING count(trip_uuid) > count(DISTINCT trip_uuid)
    UNION
    SELECT 'day_cut', event_date
    FROM trip_records
    WHERE file_date = event_date + 1 AND pickup_datetime::TIME >= TIME '23:45:00'
),
expected AS (
    SELECT lower(trim(kind, ' ')) AS kind, anomaly_date, count(*) AS reports
    FROM reported_anomalies
    WHERE anomaly_date IS NOT NULL
        AND lower(trim(kind, ' ')) IN ('missing_file', 'duplicates', 'day_cut')
    GROUP BY 1, 2
)
SELECT
    kind,
    anomaly_date,
    CASE
        WHEN f.kind IS NULL THEN 'not_found'
        WHEN e.kind IS NULL THEN 'unexpected'
        ELSE 'confirmed'
    END AS outcome,
    coalesce(e.reports, 0) AS reports
FROM findings AS f
FULL JOIN expected AS e USING (kind, anomaly_date)
