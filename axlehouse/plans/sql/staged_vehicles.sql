-- The last accepted line of each vehicle in the stage, and every such line without an id.
SELECT * EXCLUDE (file_path, line_no, arrived_at, record, reason, column_name)
FROM {{checked_vehicle_lines}}
WHERE reason IS NULL
QUALIFY vehicle_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC)
