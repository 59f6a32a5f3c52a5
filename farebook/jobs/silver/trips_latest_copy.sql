SELECT
    trip_uuid, record_id, pickup_datetime, event_date, unit_code, fare_value, payment_status,
    ingested_at, source_file
FROM trip_records
WHERE trip_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at DESC, record_id DESC) = 1
