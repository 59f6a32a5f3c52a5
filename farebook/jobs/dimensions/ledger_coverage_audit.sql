SELECT
    u.unit_code,
    u.snapshot_date,
    count(v.sk_unit) AS covering_versions,
    CASE WHEN count(v.sk_unit) = 0 THEN 'no_version' ELSE 'different_attributes' END AS problem
FROM clean_units AS u
LEFT JOIN unit_versions AS v
    ON v.unit_code = u.unit_code
    AND u.snapshot_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE '9999-12-31')
WHERE u.snapshot_date IN (
    SELECT snapshot_date FROM processed_snapshots WHERE source_table = 'silver.dim_unit'
)
GROUP BY u.unit_code, u.snapshot_date
HAVING bool_and(u.state IS DISTINCT FROM [v.unit_name, v.region, v.cost_center])
