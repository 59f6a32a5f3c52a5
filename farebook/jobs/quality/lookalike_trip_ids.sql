SELECT
    trip_uuid,
    first_value(trip_uuid) OVER spellings AS original_uuid,
    event_date,
    fare_value,
    details IS NOT DISTINCT FROM first_value(details) OVER spellings AS same_details
FROM first_trips
WHERE trim(trip_uuid, ' ') != ''
WINDOW spellings AS (PARTITION BY lower(trim(trip_uuid, ' ')) ORDER BY ingested_at, record_id)
QUALIFY row_number() OVER spellings > 1
