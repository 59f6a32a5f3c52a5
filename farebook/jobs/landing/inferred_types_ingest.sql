WITH runs AS (
    SELECT
        source_file,
        names,
        1 + (file_arrival >= DATE '2023-12-25')::INT + (file_arrival >= DATE '2024-01-24')::INT
            AS run
    FROM csv_lines
    WHERE feed = 'trips' AND is_header
),
cells AS (SELECT c.*, run FROM trip_cells AS c JOIN runs USING (source_file)),
firsts AS (
    SELECT name, min(run) AS run FROM (SELECT unnest(names) AS name, run FROM runs) GROUP BY name
),
typed AS (
    SELECT
        name,
        run,
        CASE
            WHEN name IN ('unit_code', 'project_code') OR count(text) = 0 THEN 'string'
            WHEN count(text) = count(as_int) THEN 'int'
            WHEN count(text) = count(as_double) THEN 'double'
            WHEN count(text) = count(as_date) THEN 'date'
            WHEN count(text) = count(as_timestamp) THEN 'timestamp'
            ELSE 'string'
        END AS stored_type
    FROM firsts
    LEFT JOIN cells USING (name, run)
    WHERE name != ''
    GROUP BY name, run
)
SELECT
    name AS column_name,
    stored_type,
    typed.run AS added_in_run,
    (SELECT count(*) FROM csv_lines WHERE feed = 'trips' AND NOT is_header) AS row_count,
    CASE stored_type
        WHEN 'int' THEN count(as_int)
        WHEN 'double' THEN count(as_double)
        WHEN 'date' THEN count(as_date)
        WHEN 'timestamp' THEN count(as_timestamp)
        ELSE count(text)
    END AS value_count,
    count(text) - value_count AS rescued_count
FROM typed
LEFT JOIN cells USING (name)
GROUP BY name, stored_type, typed.run
