-- The stored version of each unit that counts as current.
SELECT *, [unit_name, region, cost_center] AS state
FROM unit_versions
WHERE is_current
QUALIFY row_number() OVER (PARTITION BY unit_code ORDER BY sk_unit DESC) = 1
