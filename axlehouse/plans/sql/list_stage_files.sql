SELECT stage, file_path, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       max(arrived_at) AS last_modified,
       CASE WHEN stage = 'csv' AND file_path GLOB '*vehicles_master*.csv' THEN 'vehicles'
            WHEN stage = 'csv' AND file_path GLOB '*maintenance_log*.csv' THEN 'maintenance'
            WHEN stage = 'json' AND file_path GLOB '*telemetry_batch*.json' THEN 'telemetry_raw'
       END AS target
FROM (SELECT 'csv' AS stage, * FROM csv_stage UNION ALL SELECT 'json', * FROM json_stage)
GROUP BY stage, file_path
