WITH fixes AS (
    SELECT DISTINCT ON (vehicle_id, event_ts)
           vehicle_id, event_ts, radians(gps_lat) AS lat, radians(gps_lon) AS lon
    FROM {{fixed_readings}}
    WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
    ORDER BY gps_lat, gps_lon
), hops AS (
    SELECT vehicle_id, event_ts,
           CASE WHEN event_ts - lag(event_ts) OVER track <= INTERVAL 30 MINUTE THEN
               2 * 6371 * asin(least(1, sqrt(
                   sin((lat - lag(lat) OVER track) / 2) ** 2
                   + cos(lat) * cos(lag(lat) OVER track)
                   * sin((lon - lag(lon) OVER track) / 2) ** 2)))
           END AS km
    FROM fixes
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_ts)
)
SELECT vehicle_id, event_ts::DATE AS event_date, count(*) AS fixes, count(km) AS hops,
       coalesce(sum(km), 0) AS distance_km
FROM hops
GROUP BY ALL
