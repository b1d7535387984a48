WITH periods AS (
    SELECT vehicle_id, min(last_updated) AS from_date, max(last_updated) AS to_date,
           max(odometer_km) - min(odometer_km) AS km
    FROM vehicles
    WHERE vehicle_id IS NOT NULL AND last_updated IS NOT NULL AND odometer_km >= 0
    GROUP BY ALL
)
SELECT p.*, count(o.versions) AS work_orders, coalesce(sum(o.parts_cost_inr), 0) AS parts_cost_inr,
       coalesce(sum(o.parts_cost_inr), 0)::DOUBLE / nullif(km, 0) AS cost_per_km
FROM periods p
LEFT JOIN {{latest_work_orders}} o
    ON o.vehicle_id = p.vehicle_id AND service_date BETWEEN from_date + 1 AND to_date
GROUP BY p.vehicle_id, from_date, to_date, km
