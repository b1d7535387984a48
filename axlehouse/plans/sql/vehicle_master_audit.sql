WITH described AS (
    SELECT *, json_array(vin, registration_no, make, model, year, depot, status, odometer_km,
                         fuel_type)::VARCHAR AS content,
           row_number() OVER (PARTITION BY vehicle_id ORDER BY load_ts, source_file, line_no)
               AS position
    FROM vehicles
), issues AS (
    SELECT v.source_file, v.line_no, v.vehicle_id, unnest([
        if(regexp_matches(v.vehicle_id, '[^ ]'), NULL, 'missing_id'),
        if(regexp_matches(v.registration_no, '[^ ]'), NULL, 'missing_registration'),
        if(v.odometer_km < 0, 'negative_odometer', NULL),
        if(v.year < 1900 OR v.year > year(v.load_ts) + 1, 'bad_year', NULL),
        if(v.odometer_km >= 0 AND v.odometer_km < p.odometer_km, 'odometer_rollback', NULL),
        if(v.last_updated IS NOT DISTINCT FROM p.last_updated AND v.content <> p.content,
           'undated_change', NULL)
    ]) AS issue
    FROM described v
    LEFT JOIN described p ON p.vehicle_id = v.vehicle_id AND p.position = v.position - 1
)
FROM issues WHERE issue IS NOT NULL
