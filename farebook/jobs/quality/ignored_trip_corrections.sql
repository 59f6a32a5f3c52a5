WITH latest AS (
    SELECT *
    FROM trip_records
    QUALIFY row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at DESC, record_id DESC) = 1
)
SELECT
    trip_uuid,
    k.record_id AS kept_record_id,
    l.record_id AS latest_record_id,
    concat_ws(
        ',',
        if(k.request_date IS DISTINCT FROM l.request_date, 'request_date', NULL),
        if(k.pickup_datetime IS DISTINCT FROM l.pickup_datetime, 'pickup_datetime', NULL),
        if(k.dropoff_datetime IS DISTINCT FROM l.dropoff_datetime, 'dropoff_datetime', NULL),
        if(k.employee_id IS DISTINCT FROM l.employee_id, 'employee_id', NULL),
        if(k.cost_center IS DISTINCT FROM l.cost_center, 'cost_center', NULL),
        if(k.unit_code IS DISTINCT FROM l.unit_code, 'unit_code', NULL),
        if(k.pickup_city IS DISTINCT FROM l.pickup_city, 'pickup_city', NULL),
        if(k.dropoff_city IS DISTINCT FROM l.dropoff_city, 'dropoff_city', NULL),
        if(k.distance_km IS DISTINCT FROM l.distance_km, 'distance_km', NULL),
        if(k.duration_min IS DISTINCT FROM l.duration_min, 'duration_min', NULL),
        if(k.fare_value IS DISTINCT FROM l.fare_value, 'fare_value', NULL),
        if(k.currency IS DISTINCT FROM l.currency, 'currency', NULL),
        if(k.payment_status IS DISTINCT FROM l.payment_status, 'payment_status', NULL),
        if(k.vehicle_type IS DISTINCT FROM l.vehicle_type, 'vehicle_type', NULL)
    ) AS changed_columns,
    (l.fare - k.fare)::DECIMAL(18, 2) AS fare_change
FROM first_trips AS k
JOIN latest AS l USING (trip_uuid)
WHERE k.details IS DISTINCT FROM l.details
