WITH files AS (
    SELECT
        source_file,
        list_filter(names, lambda name, i: name != '' AND list_position(names, name) = i) AS own,
        (SELECT usual FROM usual_trip_header) AS usual,
        count(*) - 1 AS data_lines
    FROM csv_lines
    WHERE feed = 'trips'
    GROUP BY source_file, names
)
SELECT
    source_file,
    array_to_string([n FOR n IN own IF NOT list_contains(usual, n)], ',') AS added_columns,
    array_to_string([n FOR n IN usual IF NOT list_contains(own, n)], ',') AS missing_columns,
    [n FOR n IN own IF list_contains(usual, n)] != [n FOR n IN usual IF list_contains(own, n)]
        AS reordered,
    data_lines
FROM files
