WITH positions AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, event_ts AS position_ts, gps_lat, gps_lon
    FROM {{fixed_readings}} WHERE event_ts <= load_ts
    ORDER BY event_ts DESC, gps_lat DESC, gps_lon DESC
), levels AS (
    SELECT DISTINCT ON (vehicle_id) vehicle_id, event_ts AS fuel_ts, fuel_pct
    FROM telemetry WHERE event_ts <= load_ts AND fuel_pct IS NOT NULL
    ORDER BY event_ts DESC, fuel_pct DESC
), contacts AS (
    SELECT vehicle_id, max(event_ts) AS last_event_ts
    FROM {{placed_readings}} WHERE event_ts <= load_ts GROUP BY ALL
)
FROM contacts LEFT JOIN positions USING (vehicle_id) LEFT JOIN levels USING (vehicle_id)
