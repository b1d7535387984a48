-- Each staged file that a feed takes, with its arrival.
SELECT target, file_path, max(arrived_at) AS arrived_at
FROM (
    SELECT 'vehicles' AS target, * FROM csv_stage WHERE file_path GLOB '*vehicles_master*.csv'
    UNION ALL
    SELECT 'maintenance', * FROM csv_stage WHERE file_path GLOB '*maintenance_log*.csv'
    UNION ALL
    SELECT 'telemetry_raw', * FROM json_stage WHERE file_path GLOB '*telemetry_batch*.json'
)
GROUP BY ALL
