WITH fleet AS (
    SELECT vehicle_id, make, model, count(vehicle_id) OVER (PARTITION BY make, model) AS size
    FROM {{current_vehicles}}
)
SELECT make, model, code, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT vehicle_id) / max(size) AS vehicle_share, max(event_ts) AS last_event_ts
FROM (SELECT vehicle_id, event_ts, unnest(list_distinct(dtc_codes)) AS code FROM telemetry)
JOIN fleet USING (vehicle_id)
GROUP BY ALL
