WITH earlier AS (
    SELECT * FROM first_trips WHERE ingested_at < DATE '2024-02-01'
),
increment AS (
    SELECT *
    FROM trip_records
    WHERE trip_uuid IS NOT NULL AND ingested_at >= DATE '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at DESC, record_id DESC) = 1
),
merged AS (
    SELECT
        CASE
            WHEN e.trip_uuid IS NULL THEN 'inserted'
            WHEN i.trip_uuid IS NOT NULL AND i.details IS DISTINCT FROM e.details THEN 'updated'
            ELSE 'kept'
        END AS merge_action,
        CASE WHEN merge_action = 'kept' THEN e ELSE i END AS winner,
        e.event_date AS previous_event_date
    FROM earlier AS e
    FULL JOIN increment AS i ON i.trip_uuid = e.trip_uuid
)
SELECT
    winner.trip_uuid, merge_action, winner.record_id, winner.event_date, previous_event_date,
    winner.unit_code, winner.fare_value, winner.payment_status
FROM merged
