SELECT
    event_date,
    count(*) AS trips,
    count(*) FILTER (days <= 1) AS within_1_day,
    count(*) FILTER (days <= 2) AS within_2_days,
    count(*) FILTER (days <= 7) AS within_7_days,
    list(days ORDER BY days)[(99 * count(*) + 99) // 100] AS days_to_99_percent,
    max(days) AS max_lag_days
FROM (SELECT event_date, (ingested_at::DATE - event_date)::INTEGER AS days FROM first_trips)
WHERE event_date IS NOT NULL
GROUP BY event_date
