WITH changes AS (
    SELECT *, lag(snapshot_date) OVER timeline AS previous_date
    FROM (SELECT unit_code, snapshot_date, unit_name, region, cost_center FROM clean_units)
        UNPIVOT (new_value FOR attribute_name IN (unit_name, region, cost_center))
    WINDOW timeline AS (PARTITION BY unit_code, attribute_name ORDER BY snapshot_date)
    QUALIFY new_value != lag(new_value) OVER timeline
)
SELECT
    coalesce(f.unit_code, p.unit_code) AS unit_code,
    coalesce(f.attribute_name, p.attribute_name) AS attribute_name,
    coalesce(f.new_value, p.new_value) AS new_value,
    coalesce(f.snapshot_date, p.effective_date) AS change_date,
    CASE
        WHEN f.unit_code IS NULL THEN 'not_found'
        WHEN p.record_id IS NULL THEN 'unexpected'
        ELSE 'confirmed'
    END AS outcome,
    count(p.record_id) AS reports
FROM changes AS f
FULL JOIN (SELECT DISTINCT * FROM planned_unit_changes) AS p
    ON p.unit_code = f.unit_code
    AND p.attribute_name = f.attribute_name
    AND p.new_value = f.new_value
    AND p.effective_date > f.previous_date
    AND p.effective_date <= f.snapshot_date
GROUP BY 1, 2, 3, 4, 5
