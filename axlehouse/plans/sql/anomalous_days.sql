SELECT vehicle_id, event_ts::DATE AS event_date,
       count(*) FILTER (harsh_braking) AS harsh_braking_events,
       max(engine_temp_c) AS max_engine_temp_c, min(fuel_pct) AS min_fuel_pct
FROM telemetry
GROUP BY ALL
HAVING harsh_braking_events >= 4 OR bool_or(engine_temp_c > 105) OR bool_and(fuel_pct > 100)
