SELECT
    trip_uuid,
    count(*) AS copies,
    count(DISTINCT source_file) AS file_count,
    count(DISTINCT details) AS variants,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM trip_records
WHERE trip_uuid IS NOT NULL
GROUP BY trip_uuid
HAVING count(*) > 1
