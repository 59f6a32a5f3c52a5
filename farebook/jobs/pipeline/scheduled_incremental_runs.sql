WITH runs (run_no, cutoff) AS (
    VALUES
        (1, DATE '2024-01-01'), (2, DATE '2024-02-01'), (3, DATE 'infinity'), (4, DATE 'infinity')
),
seen_units AS (
    SELECT *
    FROM runs
    JOIN valid_units ON ingested_at::DATE < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY run_no, unit_code, snapshot_date ORDER BY ingested_at DESC, record_id DESC
    ) = 1
),
starts AS (
    SELECT *
    FROM seen_units
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY run_no, unit_code ORDER BY snapshot_date)
),
seen_trips AS (
    SELECT * FROM runs JOIN first_trips ON ingested_at::DATE < cutoff
),
orphans AS (
    SELECT *
    FROM seen_trips AS t
    ANTI JOIN seen_units AS u
        ON u.run_no = t.run_no AND u.unit_code = t.unit_code AND u.snapshot_date <= t.event_date
)
SELECT
    run_no,
    (SELECT count(*) FROM seen_trips WHERE run_no = r.run_no) AS silver_trips,
    (SELECT count(*) FROM seen_units WHERE run_no = r.run_no) AS clean_snapshots,
    (SELECT count(*) FROM starts WHERE run_no = r.run_no) AS versions,
    (SELECT count(*) FROM seen_trips WHERE run_no = r.run_no) AS facts,
    (SELECT count(*) FROM orphans WHERE run_no = r.run_no) AS orphan_facts
FROM runs AS r
