SELECT
    ingested_at,
    count(*) AS row_count,
    count(DISTINCT source_file) AS file_count,
    count(*) - count(trip_uuid) AS keyless_rows,
    count(DISTINCT trip_uuid) FILTER (ingested_at = first_load) AS new_trips,
    count(trip_uuid) - new_trips AS repeated_rows,
    count(*) FILTER (file_date > event_date) AS late_rows
FROM (SELECT *, min(ingested_at) OVER (PARTITION BY trip_uuid) AS first_load FROM trip_records)
GROUP BY ingested_at
