-- The last landed row of each vehicle, and every row without an id.
SELECT * FROM vehicles
QUALIFY vehicle_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY vehicle_id ORDER BY load_ts DESC, source_file DESC, line_no DESC)
