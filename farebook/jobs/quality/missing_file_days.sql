SELECT
    day AS missing_date,
    (SELECT count(*) FROM trip_records WHERE event_date = day) AS rows_filed_elsewhere
FROM due_days
ANTI JOIN trip_records ON file_date = day
