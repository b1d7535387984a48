SELECT vehicle_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS harsh_braking_events, max(speed_kmph) AS max_speed_kmph
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest(range(0, 60, 5)))
              AS window_start
    FROM {{placed_readings}}
    WHERE harsh_braking
)
GROUP BY ALL
HAVING count(*) >= 4
