SELECT * FROM vehicles QUALIFY load_ts <= max(load_ts) OVER () - INTERVAL 1 MINUTE
