SELECT
    trip_uuid,
    event_date,
    request_date,
    file_date,
    CASE
        WHEN event_date IS NULL THEN 'no_pickup'
        WHEN event_date < request_date THEN 'before_request'
        ELSE 'long_after_request'
    END AS problem,
    CASE WHEN file_date - request_date BETWEEN 0 AND 1 THEN request_date END AS proposed_date
FROM first_trips
WHERE event_date IS NULL OR event_date - request_date NOT BETWEEN 0 AND 1
