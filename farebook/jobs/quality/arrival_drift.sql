SELECT DISTINCT
    record_id,
    trip_uuid,
    file_date,
    event_date,
    (file_date - event_date)::INTEGER AS lag_days,
    CASE
        WHEN lag_days = 1 AND pickup_datetime::TIME >= TIME '23:45:00' THEN 'day_cut'
        WHEN lag_days > 0 THEN 'late'
        ELSE 'early'
    END AS drift_kind
FROM trip_records
WHERE file_date != event_date
