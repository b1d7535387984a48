WITH readings AS (FROM telemetry), fleet AS {{current_vehicles}}
FROM {{latest_alerts}}
