WITH RECURSIVE links AS (
    SELECT a.employee_id, a.trip_uuid, b.trip_uuid AS other
    FROM first_trips AS a
    JOIN first_trips AS b ON a.employee_id = b.employee_id AND a.trip_uuid != b.trip_uuid
    WHERE abs(epoch_us(a.pickup_datetime) - epoch_us(b.pickup_datetime)) <= 120_000_000
        OR abs(epoch_us(a.dropoff_datetime) - epoch_us(b.dropoff_datetime)) <= 120_000_000
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.employee_id, r.trip_uuid, l.other
    FROM reached AS r
    JOIN links AS l ON l.trip_uuid = r.other
)
SELECT trip_uuid, employee_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY trip_uuid, employee_id
