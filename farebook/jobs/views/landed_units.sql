-- The data lines of the unit files, bound by position and typed.
SELECT
    nullif(fields[1], '') AS unit_code,
    nullif(fields[2], '') AS unit_name,
    nullif(fields[3], '') AS region,
    nullif(fields[4], '') AS cost_center,
    CASE
        WHEN fields[5] SIMILAR TO '\d{4}-\d\d-\d\d' AND fields[5] >= '0001'
            THEN TRY_CAST(fields[5] AS DATE)
    END AS snapshot_date,
    source_file,
    line_no,
    arrived_at,
    file_arrival
FROM csv_lines
WHERE feed = 'units' AND NOT is_header
