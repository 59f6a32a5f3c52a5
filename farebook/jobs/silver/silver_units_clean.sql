SELECT unit_code, unit_name, region, cost_center, snapshot_date, ingested_at
FROM clean_units
