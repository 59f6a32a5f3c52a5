SELECT
    event_date,
    count(*) AS raw_rows,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS raw_fare,
    count(*) FILTER (copy_no = 1) AS trips,
    coalesce(sum(fare) FILTER (copy_no = 1), 0)::DECIMAL(18, 2) AS trip_fare,
    (raw_fare - trip_fare)::DECIMAL(18, 2) AS excess_fare
FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_uuid ORDER BY ingested_at, record_id) AS copy_no
    FROM trip_records
    WHERE trip_uuid IS NOT NULL
)
GROUP BY event_date
