SELECT (grouping(depot) + grouping(work_type) + grouping(service_month))::INTEGER AS rollup_level,
       depot, work_type, service_month, count(*) AS work_orders,
       sum(parts_cost_inr) AS parts_cost_inr,
       sum(labour_hours) AS labour_hours, sum(downtime_hours) AS downtime_hours
FROM (SELECT *, date_trunc('month', service_date)::DATE AS service_month
      FROM {{latest_work_orders}})
LEFT JOIN {{current_vehicles}} USING (vehicle_id)
GROUP BY ROLLUP (depot, work_type, service_month)
HAVING work_orders > 0
