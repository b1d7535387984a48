SELECT vehicle_id, mean(engine_temp_c)::DECIMAL(30, 10)::DECIMAL(30, 2)::DOUBLE AS avg_temp,
       max(speed_kmph) AS max_speed
FROM telemetry
GROUP BY ALL
