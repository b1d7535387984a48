SELECT technician, date_trunc('month', service_date)::DATE AS service_month,
       count(*) AS work_orders, count(DISTINCT vehicle_id) AS vehicles,
       sum(labour_hours) AS labour_hours,
       median(downtime_hours) AS median_downtime_hours
FROM {{latest_work_orders}}
GROUP BY ALL
