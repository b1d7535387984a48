WITH moments AS (
    SELECT vehicle_id, event_ts, max(engine_temp_c) AS peak,
           count(*) FILTER (NOT coolant_ok) > 0 AS has_fault
    FROM {{placed_readings}} WHERE engine_temp_c IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, lag(peak) OVER life > 105
              AND event_ts - lag(event_ts) OVER life <= INTERVAL 30 MINUTE AS continues
    FROM moments
    WINDOW life AS (PARTITION BY vehicle_id ORDER BY event_ts)
), started AS (
    SELECT *, max(if(continues, NULL, event_ts))
              OVER (PARTITION BY vehicle_id ORDER BY event_ts) AS episode_start
    FROM marked
    WHERE peak > 105
)
SELECT vehicle_id, episode_start, max(event_ts) AS episode_end, count(*) AS moments,
       max(peak) AS peak_temp_c, bool_or(has_fault) AS coolant_fault
FROM started
GROUP BY ALL
