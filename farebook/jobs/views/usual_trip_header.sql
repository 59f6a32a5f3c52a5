-- The names in the usual header of a trip file, in order.
SELECT
    [
        'trip_uuid', 'request_date', 'pickup_datetime', 'dropoff_datetime', 'employee_id',
        'cost_center', 'unit_code', 'pickup_city', 'dropoff_city', 'distance_km', 'duration_min',
        'fare_value', 'currency', 'payment_status', 'vehicle_type'
    ] AS usual
