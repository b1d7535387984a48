SELECT DISTINCT * EXCLUDE (load_ts) FROM telemetry
