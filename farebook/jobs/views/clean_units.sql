-- The latest valid row for each unit and snapshot date.
SELECT *
FROM valid_units
QUALIFY row_number() OVER (
    PARTITION BY unit_code, snapshot_date ORDER BY ingested_at DESC, record_id DESC
) = 1
