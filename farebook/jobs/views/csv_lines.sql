-- The non-blank lines of all archived files, split into fields and paired with their header.
SELECT
    *,
    first(fields) OVER (PARTITION BY feed, source_file ORDER BY line_no) AS names,
    line_no = min(line_no) OVER (PARTITION BY feed, source_file) AS is_header
FROM (
    SELECT
        *,
        min(arrived_at) OVER (PARTITION BY feed, source_file) AS file_arrival,
        [
            CASE
                WHEN field LIKE '"%'
                    THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                ELSE field
            END
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
        ] AS fields
    FROM (
        SELECT 'trips' AS feed, * FROM trip_file_lines
        UNION ALL
        SELECT 'units', * FROM unit_file_lines
    )
)
WHERE line_text NOT SIMILAR TO ' *'
