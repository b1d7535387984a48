SELECT vehicle_id, event_ts, event_ts::DATE AS event_date, speed_kmph, engine_temp_c, fuel_pct, rpm,
       harsh_braking, ((engine_temp_c > 105) IS TRUE)::INTEGER AS high_temp_flag,
       ((fuel_pct < 15) IS TRUE)::INTEGER AS low_fuel_flag
FROM telemetry
