SELECT
    h.name AS column_name,
    count(text) AS value_count,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(as_int) THEN 'int'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_date) THEN 'date'
        WHEN count(as_timestamp) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    CASE WHEN h.name = 'unit_code' THEN 'string' ELSE inferred_type END AS final_type,
    count(*) FILTER (text SIMILAR TO '0\d+') AS zero_padded
FROM (SELECT DISTINCT unnest(names) AS name FROM csv_lines WHERE feed = 'trips' AND is_header) AS h
LEFT JOIN trip_cells AS c ON c.name = h.name AND c.surplus = 0
WHERE h.name != ''
GROUP BY h.name
