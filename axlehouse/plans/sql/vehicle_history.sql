WITH loads AS (
    SELECT *, json_array(vin, registration_no, make, model, year, depot, status, odometer_km,
                         fuel_type, last_updated)::VARCHAR AS content
    FROM vehicles
    WHERE vehicle_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vehicle_id, load_ts ORDER BY source_file DESC, line_no DESC)
), changes AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY vehicle_id ORDER BY load_ts)
)
SELECT * EXCLUDE (load_ts, source_file, line_no, content),
       (row_number() OVER life)::INTEGER AS version_no,
       load_ts AS valid_from, lead(load_ts) OVER life AS valid_to
FROM changes
WINDOW life AS (PARTITION BY vehicle_id ORDER BY load_ts)
