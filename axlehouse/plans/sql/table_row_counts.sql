SELECT 'vehicles' AS table_name, count(*) AS row_count FROM vehicles
UNION ALL SELECT 'maintenance', count(*) FROM maintenance
UNION ALL SELECT 'telemetry_raw', count(*) FROM telemetry_raw
UNION ALL SELECT 'telemetry', count(*) FROM telemetry
