SELECT
    unit_code, snapshot_date, cost_center,
    row_number() OVER (ORDER BY unit_code, snapshot_date) AS sort_position
FROM clean_units
