WITH moments AS (
    SELECT vehicle_id, event_date, bool_or(speed_kmph = 0 AND rpm > 0) AS is_idle,
           epoch_us(lead(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts))
               - epoch_us(event_ts) AS micros
    FROM {{placed_readings}}
    GROUP BY vehicle_id, event_date, event_ts
)
SELECT vehicle_id, event_date,
       sum(if(micros <= 1800e6, micros, 0)) / 1e6 AS observed_seconds,
       sum(if(micros <= 1800e6 AND is_idle, micros, 0)) / 1e6 AS idle_seconds,
       idle_seconds / nullif(observed_seconds, 0) AS idle_share
FROM moments
GROUP BY vehicle_id, event_date
