-- Bronze unit rows that lack no required field, with their attributes as one value.
SELECT *, [unit_name, region, cost_center] AS state
FROM unit_snapshots
WHERE unit_code IS NOT NULL
    AND unit_name IS NOT NULL
    AND region IS NOT NULL
    AND cost_center IS NOT NULL
    AND snapshot_date IS NOT NULL
