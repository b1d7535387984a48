SELECT * EXCLUDE (load_ts) FROM {{load_maintenance_files}}
