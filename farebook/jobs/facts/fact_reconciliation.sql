SELECT
    bronze_rows,
    keyless_rows,
    bronze_rows - keyless_rows - silver_trips AS dropped_copies,
    * EXCLUDE (bronze_rows, keyless_rows),
    silver_trips = fact_rows AND silver_fare = fact_fare AND orphan_facts = 0 AS passed
FROM (
    SELECT
        (SELECT count(*) FROM daily_trips) AS bronze_rows,
        (SELECT count(*) FROM daily_trips WHERE trip_uuid IS NULL) AS keyless_rows,
        (SELECT count(*) FROM first_trips) AS silver_trips,
        count(*) AS fact_rows,
        count(*) FILTER (snapshot_date IS NULL) AS orphan_facts,
        (SELECT coalesce(sum(fare), 0) FROM first_trips)::DECIMAL(18, 2) AS silver_fare,
        coalesce(sum(fare), 0)::DECIMAL(18, 2) AS fact_fare,
        coalesce(sum(fare) FILTER (snapshot_date IS NULL), 0)::DECIMAL(18, 2) AS orphan_fare
    FROM attributed_trips
)
