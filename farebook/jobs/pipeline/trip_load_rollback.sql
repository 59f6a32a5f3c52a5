WITH heirs AS (
    SELECT *
    FROM trip_records
    WHERE ingested_at::DATE NOT BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
    QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at, record_id) = 1
)
SELECT
    t.trip_uuid,
    CASE WHEN h.record_id IS NULL THEN 'removed' ELSE 'replaced' END AS rollback_action,
    t.record_id AS old_record_id,
    h.record_id AS new_record_id,
    t.event_date AS old_event_date,
    h.event_date AS new_event_date,
    t.cost_center AS old_cost_center,
    (
        SELECT arg_max(u.cost_center, u.snapshot_date)
        FROM clean_units AS u
        WHERE u.unit_code = h.unit_code AND u.snapshot_date <= h.event_date
    ) AS new_cost_center,
    t.fare_value AS old_fare_value,
    h.fare_value AS new_fare_value
FROM attributed_trips AS t
LEFT JOIN heirs AS h ON h.trip_uuid = t.trip_uuid
WHERE t.ingested_at::DATE BETWEEN DATE '2024-01-08' AND DATE '2024-01-14'
