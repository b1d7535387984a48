-- Each record of the maintenance logs with its typed values, and a reason if it must be rejected.
WITH records AS (
    SELECT *, [if(regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), x, NULL)
               FOR x IN f] AS n
    FROM {{csv_records}}
    WHERE regexp_full_match(file_path, '.*maintenance_log.*[.]csv')
)
SELECT file_path, line_no, arrived_at, record, f[1] AS work_order_id, f[2] AS vehicle_id,
       CASE WHEN regexp_full_match(f[3], '\d{4}-\d\d-\d\d') THEN try_strptime(f[3], '%Y-%m-%d')
            WHEN regexp_full_match(f[3], '\d\d-\d\d-\d{4}') THEN try_strptime(f[3], '%d-%m-%Y')
       END::DATE AS service_date,
       f[4] AS work_type, f[5] AS technician,
       try_cast(n[6] AS DOUBLE) AS labour_hours,
       try_cast(n[7] AS DECIMAL(38, 0)) AS parts_cost_inr,
       try_cast(n[8] AS DOUBLE) AS downtime_hours,
       f[9] AS notes,
       CASE WHEN len(f) IS DISTINCT FROM 9 THEN NULL
            WHEN f[3] IS NOT NULL AND service_date IS NULL THEN 'service_date'
            WHEN f[6] IS NOT NULL AND labour_hours IS NULL THEN 'labour_hours'
            WHEN f[7] IS NOT NULL AND parts_cost_inr IS NULL THEN 'parts_cost_inr'
            WHEN f[8] IS NOT NULL AND downtime_hours IS NULL THEN 'downtime_hours'
       END AS column_name,
       CASE WHEN len(f) IS DISTINCT FROM 9 THEN 'bad_shape'
            WHEN column_name IS NOT NULL THEN 'bad_value'
       END AS reason
FROM records
