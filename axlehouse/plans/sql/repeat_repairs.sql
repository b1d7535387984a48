WITH visits AS (
    SELECT vehicle_id, work_type, service_date, count(*) AS orders, sum(parts_cost_inr) AS cost
    FROM {{latest_work_orders}} GROUP BY ALL
)
SELECT vehicle_id, work_type, v.service_date, max(p.service_date) AS previous_date,
       min(v.service_date - p.service_date)::INTEGER AS days_between,
       v.orders AS work_orders, v.cost AS parts_cost_inr
FROM visits v JOIN visits p USING (vehicle_id, work_type)
WHERE v.service_date - p.service_date BETWEEN 1 AND 30
GROUP BY ALL
