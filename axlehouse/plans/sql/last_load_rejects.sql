WITH last_loads AS (SELECT target, max(arrived_at)::DATE AS day FROM {{wanted_files}} GROUP BY ALL)
SELECT target, file_path, line_no, reason, column_name, record
FROM {{checked_lines}} JOIN last_loads USING (target)
WHERE reason IS NOT NULL AND arrived_at::DATE = day
