SELECT * EXCLUDE (line_no, arrived_at)
FROM landed_trips
