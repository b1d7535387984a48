SELECT * EXCLUDE (gps_lat, gps_lon, coolant_ok, dtc_codes, load_ts)
FROM telemetry
WHERE fuel_pct > 100 OR engine_temp_c > 150
