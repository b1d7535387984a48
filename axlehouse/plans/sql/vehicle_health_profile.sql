WITH contact AS (
    SELECT vehicle_id, count(*) AS readings, max(event_ts) AS last_event_ts
    FROM telemetry GROUP BY ALL
), alerts AS (
    SELECT vehicle_id, count(*) AS days, max(event_date) AS last_alert_date
    FROM {{vehicle_days}} WHERE alert_type IS NOT NULL GROUP BY ALL
), work AS (
    SELECT vehicle_id, count(*) AS orders, sum(parts_cost_inr) AS cost,
           sum(downtime_hours) AS hours, max(service_date) AS last_service_date
    FROM {{latest_work_orders}} GROUP BY ALL
)
SELECT vehicle_id, depot, make, model, status, coalesce(readings, 0) AS readings, last_event_ts,
       coalesce(days, 0) AS alert_days, last_alert_date, coalesce(orders, 0) AS work_orders,
       coalesce(cost, 0) AS parts_cost_inr, coalesce(hours, 0) AS downtime_hours, last_service_date
FROM {{current_vehicles}}
LEFT JOIN contact USING (vehicle_id)
LEFT JOIN alerts USING (vehicle_id)
LEFT JOIN work USING (vehicle_id)
WHERE vehicle_id IS NOT NULL
