SELECT
    unit_code,
    snapshot_date,
    digest AS content_hash,
    c.sk_unit AS current_sk,
    CASE
        WHEN c.sk_unit IS NULL THEN 'new'
        WHEN c.content_hash != digest THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind,
    CASE WHEN c.sk_unit IS NOT NULL THEN u.state IS DISTINCT FROM c.state END AS attributes_differ
FROM (SELECT *, sha256(array_to_string(state, '||')) AS digest FROM clean_units) AS u
LEFT JOIN current_unit_versions AS c USING (unit_code)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM clean_units)
