WITH arrivals AS (
    SELECT source_file, min(arrived_at) AS arrival FROM trip_file_lines GROUP BY source_file
),
coming_units AS (
    SELECT unit_code, snapshot_date FROM valid_units
    UNION
    SELECT unit_code, snapshot_date
    FROM clean_landed_units
    ANTI JOIN unit_snapshots USING (unit_code, snapshot_date)
),
judged AS (
    SELECT
        source_file,
        trip_uuid,
        pickup_datetime,
        TRY_CAST(fare_value::VARCHAR AS DECIMAL(18, 2)) AS fare,
        trip_uuid IS NOT NULL
            AND row_number() OVER (
                PARTITION BY trip_uuid ORDER BY arrival, source_file, line_no
            ) = 1
            AND NOT EXISTS (FROM daily_trips AS d WHERE d.trip_uuid = l.trip_uuid) AS is_new,
        EXISTS (
            FROM coming_units AS u
            WHERE u.unit_code = l.unit_code AND u.snapshot_date <= l.pickup_datetime::DATE
        ) AS has_version
    FROM landed_trips AS l
    JOIN arrivals USING (source_file)
)
SELECT
    source_file,
    count(*) AS data_lines,
    count(*) FILTER (trip_uuid IS NULL) AS keyless_lines,
    count(trip_uuid) FILTER (NOT is_new) AS repeated_lines,
    count(*) FILTER (is_new) AS new_trips,
    coalesce(sum(fare) FILTER (is_new), 0)::DECIMAL(18, 2) AS new_fare,
    count(*) FILTER (is_new AND NOT has_version) AS orphan_trips,
    count(*) FILTER (is_new AND pickup_datetime < DATE '2024-02-01') AS closed_period_trips
FROM judged
GROUP BY source_file
