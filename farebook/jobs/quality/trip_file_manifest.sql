SELECT
    source_file,
    file_date,
    min(ingested_at) AS first_ingested_at,
    count(*) AS row_count,
    count(*) - count(trip_uuid) AS keyless_rows,
    count(DISTINCT kept_id) AS kept_trips,
    count(trip_uuid) - count(DISTINCT kept_id) AS dropped_copies,
    min(event_date) AS first_event_date,
    max(event_date) AS last_event_date
FROM trip_records
LEFT JOIN (SELECT record_id AS kept_id FROM first_trips) ON kept_id = record_id
GROUP BY source_file, file_date
