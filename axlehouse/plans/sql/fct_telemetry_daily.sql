WITH days AS (
    SELECT vehicle_id, event_ts::DATE AS event_date,
           list(speed_kmph) AS speeds, list(engine_temp_c) AS temps, list(fuel_pct) AS levels,
           count(*) FILTER (harsh_braking) AS brakings, count(*) FILTER (engine_temp_c > 105) AS hot
    FROM telemetry
    GROUP BY ALL
)
SELECT vehicle_id, event_date,
       list_avg(speeds) AS avg_speed_kmph, list_max(speeds) AS max_speed_kmph,
       list_avg(temps) AS avg_engine_temp_c, list_max(temps) AS max_engine_temp_c,
       list_avg(levels) AS avg_fuel_pct, list_min(levels) AS min_fuel_pct,
       brakings AS harsh_braking_events, hot AS high_temp_events
FROM days
