SELECT
    unit_code, valid_from, valid_to, is_current, unit_name, region, cost_center,
    (
        SELECT max(snapshot_date)
        FROM clean_units AS u
        WHERE u.unit_code = v.unit_code AND snapshot_date <= coalesce(valid_to, DATE 'infinity')
    ) AS last_confirmed
FROM unit_history AS v
