SELECT
    r.source_file,
    t.source_file AS original_file,
    count(DISTINCT trip_uuid) AS repeated_trips,
    count(DISTINCT trip_uuid) FILTER (r.details IS DISTINCT FROM t.details) AS corrected_trips,
    count(DISTINCT trip_uuid) / max(file_trips) AS share_of_original
FROM trip_records AS r
JOIN (SELECT *, count(*) OVER (PARTITION BY source_file) AS file_trips FROM first_trips) AS t
    USING (trip_uuid)
WHERE r.source_file != t.source_file
GROUP BY r.source_file, t.source_file
