SELECT * EXCLUDE (load_ts) FROM {{load_vehicle_files}}
