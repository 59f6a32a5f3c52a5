-- The first delivered copy of each trip.
SELECT *
FROM trip_records
WHERE trip_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at, record_id) = 1
