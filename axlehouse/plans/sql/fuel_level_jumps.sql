WITH levels AS (
    SELECT vehicle_id, event_ts, min(fuel_pct) AS level,
           lag(event_ts) OVER life AS previous_ts, lag(min(fuel_pct)) OVER life AS previous_pct,
           round(level - previous_pct, 6) AS change_pct
    FROM {{placed_readings}}
    WHERE fuel_pct BETWEEN 0 AND 100
    GROUP BY vehicle_id, event_ts
    WINDOW life AS (PARTITION BY vehicle_id ORDER BY event_ts)
)
SELECT vehicle_id, event_ts,
       CASE WHEN change_pct >= 20 THEN 'refuel'
            WHEN change_pct <= -20 AND event_ts - previous_ts <= INTERVAL 30 MINUTE
            THEN 'sudden_drop'
       END AS jump_type,
       previous_ts, previous_pct, level AS fuel_pct, change_pct
FROM levels
WHERE jump_type IS NOT NULL
