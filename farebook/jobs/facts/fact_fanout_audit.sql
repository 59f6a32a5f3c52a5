WITH surplus AS (
    SELECT t.*
    FROM first_trips AS t
    JOIN unit_versions AS v
        ON v.unit_code = t.unit_code
        AND t.event_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY t.trip_uuid) > 1
)
SELECT
    unit_code,
    count(DISTINCT trip_uuid) AS affected_trips,
    min(event_date) AS first_event_date,
    max(event_date) AS last_event_date,
    count(*) AS surplus_rows,
    coalesce(sum(fare), 0)::DECIMAL(18, 2) AS surplus_fare
FROM surplus
GROUP BY unit_code
