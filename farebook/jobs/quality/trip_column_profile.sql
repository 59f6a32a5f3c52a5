WITH cells AS (
    SELECT
        date_trunc('month', ingested_at)::DATE AS month_start,
        unnest((SELECT usual FROM usual_trip_header)) AS column_name,
        unnest([
            trip_uuid, request_date::VARCHAR, pickup_datetime::VARCHAR, dropoff_datetime::VARCHAR,
            employee_id, cost_center, unit_code, pickup_city, dropoff_city,
            if(distance_km = 0, '0', distance_km::VARCHAR), duration_min::VARCHAR,
            if(fare_value = 0, '0', fare_value::VARCHAR), currency, payment_status, vehicle_type
        ]) AS text
    FROM daily_trips
),
marked AS (
    SELECT *, column_name NOT SIMILAR TO '.*_(date|datetime|km|min|value)' AS is_text FROM cells
)
SELECT
    month_start,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (text SIMILAR TO ' *') END AS blank_count,
    CASE WHEN is_text THEN max(length(text))::INTEGER END AS max_length
FROM marked
GROUP BY month_start, column_name, is_text
