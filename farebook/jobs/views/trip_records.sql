-- Bronze trip rows with their two dates, their fare in cents and their details as one value.
SELECT
    *,
    pickup_datetime::DATE AS event_date,
    try_strptime(regexp_extract(source_file, '(\d{4}_\d\d_\d\d)\.csv$', 1), '%Y_%m_%d')::DATE
        AS file_date,
    TRY_CAST(fare_value::VARCHAR AS DECIMAL(18, 2)) AS fare,
    struct_pack(
        request_date, pickup_datetime, dropoff_datetime, employee_id, cost_center, unit_code,
        pickup_city, dropoff_city, distance_km, duration_min, fare_value, currency,
        payment_status, vehicle_type
    ) AS details
FROM daily_trips
