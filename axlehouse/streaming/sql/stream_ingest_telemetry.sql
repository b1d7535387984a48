SELECT * EXCLUDE (load_ts) FROM {{load_telemetry_files}}
