WITH deliveries AS (
    SELECT
        *,
        1 + (ingested_at >= DATE '2024-01-01')::INT + (ingested_at >= DATE '2024-02-01')::INT
            AS run_no,
        record_id IN (SELECT record_id FROM valid_units) AS is_valid,
        [unit_name, region, cost_center] AS state
    FROM unit_snapshots
),
merges AS (
    SELECT *, lag(state) OVER (PARTITION BY unit_code, snapshot_date ORDER BY run_no) AS held
    FROM (
        SELECT *
        FROM deliveries
        WHERE is_valid
        QUALIFY row_number() OVER (
            PARTITION BY unit_code, snapshot_date, run_no ORDER BY ingested_at DESC, record_id DESC
        ) = 1
    )
),
reads AS (
    SELECT
        run_no,
        snapshot_date,
        count(*) AS read_rows,
        count(*) FILTER (NOT is_valid) AS rejected_rows
    FROM deliveries
    GROUP BY run_no, snapshot_date
)
SELECT
    *,
    sum(inserted_rows) OVER (PARTITION BY snapshot_date ORDER BY run_no)::BIGINT AS stored_rows
FROM (
    SELECT
        reads.*,
        count(state) - count(held) AS inserted_rows,
        count(held) AS replaced_rows,
        count(*) FILTER (held != state) AS changed_rows
    FROM reads
    LEFT JOIN merges USING (run_no, snapshot_date)
    GROUP BY ALL
)
