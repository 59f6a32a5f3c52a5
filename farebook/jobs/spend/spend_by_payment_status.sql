SELECT
    month_start,
    cost_center,
    count(*) AS trips,
    coalesce(sum(fare) FILTER (status = 'approved'), 0)::DECIMAL(18, 2) AS approved_fare,
    coalesce(sum(fare) FILTER (status = 'pending'), 0)::DECIMAL(18, 2) AS pending_fare,
    coalesce(sum(fare) FILTER (status = 'cancelled'), 0)::DECIMAL(18, 2) AS cancelled_fare,
    (coalesce(sum(fare), 0) - approved_fare - pending_fare - cancelled_fare)::DECIMAL(18, 2)
        AS other_fare
FROM (SELECT *, lower(trim(payment_status, ' ')) AS status FROM attributed_trips)
GROUP BY month_start, cost_center
