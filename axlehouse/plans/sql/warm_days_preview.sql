FROM {{fct_telemetry_daily}}
WHERE max_engine_temp_c > 90
ORDER BY vehicle_id NULLS LAST, event_date NULLS LAST
LIMIT 10
