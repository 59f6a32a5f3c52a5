-- The days on which a trip file is due.
SELECT unnest(generate_series(DATE '2023-12-01', DATE '2024-03-07', INTERVAL 1 DAY))::DATE AS day
