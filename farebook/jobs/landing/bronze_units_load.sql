SELECT
    unit_code,
    unit_name,
    region,
    cost_center,
    snapshot_date,
    source_file,
    CASE WHEN file_arrival < DATE '2024-01-15' THEN 1 ELSE 2 END AS load_no
FROM landed_units
QUALIFY load_no = min(load_no) OVER (PARTITION BY unit_code, snapshot_date)
