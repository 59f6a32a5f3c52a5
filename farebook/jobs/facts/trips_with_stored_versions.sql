SELECT
    t.trip_uuid, v.sk_unit, t.event_date, t.unit_code, t.fare_value, v.cost_center, v.unit_name,
    v.region
FROM first_trips AS t
LEFT JOIN unit_versions AS v
    ON v.unit_code = t.unit_code
    AND t.event_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
