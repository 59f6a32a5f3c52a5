WITH old_fact AS (
    SELECT t.trip_uuid, u.state
    FROM first_trips AS t
    LEFT JOIN (SELECT * FROM valid_units WHERE ingested_at < DATE '2024-02-01') AS u
        ON u.unit_code = t.unit_code AND u.snapshot_date <= t.event_date
    WHERE t.ingested_at < DATE '2024-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY t.trip_uuid ORDER BY u.snapshot_date DESC, u.ingested_at DESC, u.record_id DESC
    ) = 1
)
SELECT
    event_date,
    count(*) FILTER (o.trip_uuid IS NULL) AS inserted_rows,
    count(o.trip_uuid) FILTER (o.state IS DISTINCT FROM n.state) AS restated_rows,
    count(*) AS fact_rows
FROM attributed_trips AS n
LEFT JOIN old_fact AS o ON o.trip_uuid = n.trip_uuid
GROUP BY event_date
HAVING inserted_rows + restated_rows > 0
