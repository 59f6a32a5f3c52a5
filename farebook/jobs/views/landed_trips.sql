-- The data lines of the trip files, bound by header name and typed.
SELECT
    max(text) FILTER (name = 'trip_uuid') AS trip_uuid,
    max(as_date) FILTER (name = 'request_date') AS request_date,
    max(as_timestamp) FILTER (name = 'pickup_datetime') AS pickup_datetime,
    max(as_timestamp) FILTER (name = 'dropoff_datetime') AS dropoff_datetime,
    max(text) FILTER (name = 'employee_id') AS employee_id,
    max(text) FILTER (name = 'cost_center') AS cost_center,
    max(text) FILTER (name = 'unit_code') AS unit_code,
    max(text) FILTER (name = 'pickup_city') AS pickup_city,
    max(text) FILTER (name = 'dropoff_city') AS dropoff_city,
    max(number) FILTER (name = 'distance_km') AS distance_km,
    max(whole_number) FILTER (name = 'duration_min') AS duration_min,
    max(number) FILTER (name = 'fare_value') AS fare_value,
    max(text) FILTER (name = 'currency') AS currency,
    max(text) FILTER (name = 'payment_status') AS payment_status,
    max(text) FILTER (name = 'vehicle_type') AS vehicle_type,
    source_file,
    line_no,
    arrived_at
FROM (
    SELECT
        *,
        CASE WHEN text SIMILAR TO '[-+]?\d+' THEN TRY_CAST(text AS INTEGER) END AS whole_number,
        CASE WHEN text SIMILAR TO '[-+]?(\d+\.?\d*|\.\d+)' THEN TRY_CAST(text AS DOUBLE) END
            AS number
    FROM trip_cells
)
GROUP BY source_file, line_no, arrived_at
