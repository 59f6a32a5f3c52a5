SELECT * EXCLUDE (file_date, fare, details)
FROM first_trips
