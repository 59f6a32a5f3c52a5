SELECT as_of_date, unit_code, unit_name, region, cost_center, valid_from
FROM (SELECT DISTINCT last_day(snapshot_date) AS as_of_date FROM clean_units)
JOIN unit_history ON valid_from <= as_of_date
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY as_of_date, unit_code)
