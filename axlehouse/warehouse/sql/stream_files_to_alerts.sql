WITH documents AS (FROM telemetry_raw UNION ALL BY NAME FROM {{load_telemetry_files}}),
     readings AS (FROM telemetry UNION ALL BY NAME FROM {{typed_readings}}),
     fleet AS {{merge_vehicle_files}}
FROM {{latest_alerts}}
