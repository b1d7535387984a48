SELECT vehicle_id, work_order_id, work_type, service_date, event_ts, engine_temp_c,
       (event_ts::DATE - service_date)::INTEGER AS days_after
FROM maintenance JOIN telemetry USING (vehicle_id)
WHERE engine_temp_c > 105 AND days_after BETWEEN 1 AND 7
