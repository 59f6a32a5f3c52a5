SELECT
    v.unit_code, v.valid_from, v.unit_name, v.region, v.cost_center,
    count(*) AS trips,
    min(event_date) AS first_event_date,
    max(event_date) AS last_event_date
FROM first_trips AS t
ASOF JOIN unit_history AS v ON v.unit_code = t.unit_code AND t.event_date >= v.valid_from
GROUP BY ALL
