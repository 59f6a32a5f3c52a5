SELECT
    t.trip_uuid, t.event_date, t.employee_id, t.unit_code, t.fare_value, t.unit_name, t.region,
    t.cost_center, s.home_unit_code, s.job_grade, s.manager_id, c.division, c.parent_cost_center
FROM attributed_trips AS t
LEFT JOIN clean_staff AS s ON s.employee_id = t.employee_id AND s.snapshot_date <= t.event_date
LEFT JOIN cost_center_snapshots AS c
    ON c.cost_center = t.cost_center AND c.snapshot_date <= t.event_date
QUALIFY row_number() OVER (
    PARTITION BY t.trip_uuid
    ORDER BY s.snapshot_date DESC, c.snapshot_date DESC, c.ingested_at DESC, c.record_id DESC
) = 1
