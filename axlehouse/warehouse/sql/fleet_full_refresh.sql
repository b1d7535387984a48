WITH documents AS {{load_telemetry_files}},
     readings AS {{typed_readings}},
     fleet AS {{staged_vehicles}}
FROM {{latest_alerts}}
