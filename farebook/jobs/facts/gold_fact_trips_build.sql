SELECT
    trip_uuid, event_date, pickup_datetime, dropoff_datetime, employee_id, unit_code, fare_value,
    distance_km, cost_center, unit_name, region
FROM attributed_trips
