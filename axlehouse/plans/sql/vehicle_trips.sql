WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS gap
    FROM {{placed_readings}}
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS trip
    FROM marked
)
SELECT vehicle_id, min(event_ts) AS trip_start, max(event_ts) AS trip_end, count(*) AS readings,
       mean(speed_kmph) AS avg_speed_kmph, max(speed_kmph) AS max_speed_kmph,
       count(*) FILTER (harsh_braking) AS harsh_braking_events
FROM numbered
GROUP BY vehicle_id, trip
