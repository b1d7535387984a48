WITH fixes AS (
    SELECT DISTINCT ON (vehicle_id, event_ts)
           vehicle_id, event_ts, radians(gps_lat) AS lat, radians(gps_lon) AS lon, fuel_pct
    FROM {{fixed_readings}}
    WHERE event_ts IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
    ORDER BY gps_lat, gps_lon, fuel_pct
), totals AS (
    SELECT b.vehicle_id,
           sum(2 * 6371 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
           )))) AS km,
           sum(a.fuel_pct - b.fuel_pct) AS used
    FROM fixes b ASOF JOIN fixes a ON b.vehicle_id = a.vehicle_id AND b.event_ts > a.event_ts
    WHERE b.event_ts - a.event_ts <= INTERVAL 30 MINUTE
      AND abs(round(a.fuel_pct - b.fuel_pct, 6)) < 20
    GROUP BY ALL
)
SELECT vehicle_id, make, model, km AS distance_km, used AS fuel_used_pct,
       100 * used / nullif(km, 0) AS pct_per_100km,
       100 * sum(used) OVER kind / nullif(sum(km) OVER kind, 0) AS model_pct_per_100km
FROM totals JOIN {{current_vehicles}} USING (vehicle_id)
WINDOW kind AS (PARTITION BY make, model)
