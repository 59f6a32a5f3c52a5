WITH added AS (
    SELECT
        name,
        CASE
            WHEN min(file_arrival) < DATE '2024-01-10' THEN 1
            WHEN min(file_arrival) < DATE '2024-01-24' THEN 2
            ELSE 3
        END AS added_in_run
    FROM (SELECT file_arrival, unnest(names) AS name FROM csv_lines WHERE feed = 'trips')
    WHERE name != '' AND name NOT IN (SELECT unnest(usual) FROM usual_trip_header)
    GROUP BY name
),
kept AS (
    SELECT text AS trip_uuid, source_file, line_no, unnest((SELECT list(added) FROM added)) AS added
    FROM (
        SELECT *
        FROM trip_cells
        WHERE name = 'trip_uuid' AND text IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY text ORDER BY file_arrival, source_file, line_no
        ) = 1
    )
)
SELECT k.trip_uuid, k.added.name AS column_name, c.text AS column_value, k.added.added_in_run
FROM kept AS k
LEFT JOIN trip_cells AS c
    ON c.source_file = k.source_file AND c.line_no = k.line_no AND c.name = k.added.name
