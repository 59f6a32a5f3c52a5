-- The last valid landed line for each unit and snapshot date.
SELECT *
FROM landed_units
WHERE COLUMNS(['unit_code', 'unit_name', 'region', 'cost_center', 'snapshot_date']) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY unit_code, snapshot_date ORDER BY file_arrival DESC, source_file DESC, line_no DESC
) = 1
