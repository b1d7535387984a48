-- Each record of the vehicle files with its typed values, and a reason if it must be rejected.
SELECT file_path, line_no, arrived_at, record,
       f[1] AS vehicle_id, f[2] AS vin, f[3] AS registration_no, f[4] AS make, f[5] AS model,
       if(regexp_full_match(f[6], '[+-]?\d+'), try_cast(f[6] AS BIGINT), NULL) AS year,
       f[7] AS depot, f[8] AS status,
       if(regexp_full_match(f[9], '[+-]?\d+'), try_cast(f[9] AS BIGINT), NULL) AS odometer_km,
       f[10] AS fuel_type,
       CASE WHEN regexp_full_match(f[11], '\d{4}-\d\d-\d\d') THEN try_strptime(f[11], '%Y-%m-%d')
            WHEN regexp_full_match(f[11], '\d\d-\d\d-\d{4}') THEN try_strptime(f[11], '%d-%m-%Y')
       END::DATE AS last_updated,
       CASE WHEN len(f) IS DISTINCT FROM 11 THEN NULL
            WHEN f[6] IS NOT NULL AND year IS NULL THEN 'year'
            WHEN f[9] IS NOT NULL AND odometer_km IS NULL THEN 'odometer_km'
            WHEN f[11] IS NOT NULL AND last_updated IS NULL THEN 'last_updated'
       END AS column_name,
       CASE WHEN len(f) IS DISTINCT FROM 11 THEN 'bad_shape'
            WHEN column_name IS NOT NULL THEN 'bad_value'
       END AS reason
FROM {{csv_records}}
WHERE regexp_full_match(file_path, '.*vehicles_master.*[.]csv')
