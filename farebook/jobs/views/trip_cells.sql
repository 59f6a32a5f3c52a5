-- One row per data line of a trip file and name in its header, with the text read as each type.
SELECT
    *,
    CASE WHEN text SIMILAR TO '-?\d{1,9}' THEN TRY_CAST(text AS INTEGER) END AS as_int,
    CASE WHEN text SIMILAR TO '-?\d+(\.\d+)?' THEN TRY_CAST(text AS DOUBLE) END AS as_double,
    CASE
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND text >= '0001' THEN TRY_CAST(text AS DATE)
    END AS as_date,
    CASE
        WHEN text SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND text >= '0001'
            THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
    END AS as_timestamp
FROM (
    SELECT * EXCLUDE (fields, names), nullif(fields[list_position(names, name)], '') AS text
    FROM (
        SELECT *, len(fields) - len(names) AS surplus, unnest(list_distinct(names)) AS name
        FROM csv_lines
        WHERE feed = 'trips' AND NOT is_header
    )
)
