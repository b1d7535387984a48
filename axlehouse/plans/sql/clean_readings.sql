WITH mended AS (
    SELECT *,
           translate(trim(vehicle_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_id,
           rpm BETWEEN 1 AND 100
               AND (fuel_pct = 0 OR fuel_pct = floor(fuel_pct) AND fuel_pct BETWEEN 101 AND 10000)
               AS swapped,
           if(swapped, try_cast(fuel_pct AS BIGINT), rpm) AS new_rpm,
           if(swapped, rpm, if(fuel_pct BETWEEN 0 AND 100, fuel_pct, NULL)) AS new_fuel,
           if(speed_kmph BETWEEN 0 AND 200, speed_kmph, NULL) AS new_speed,
           if(engine_temp_c BETWEEN 0 AND 150, engine_temp_c, NULL) AS new_temp
    FROM telemetry
    WHERE event_ts BETWEEN load_ts - INTERVAL 365 DAY AND load_ts
)
SELECT new_id AS vehicle_id, event_ts, new_speed AS speed_kmph, new_temp AS engine_temp_c,
       new_rpm AS rpm, new_fuel AS fuel_pct, harsh_braking,
       nullif(concat_ws(',',
           if(new_id <> mended.vehicle_id, 'vehicle_id', NULL),
           if(new_speed IS DISTINCT FROM mended.speed_kmph, 'speed_kmph', NULL),
           if(new_temp IS DISTINCT FROM mended.engine_temp_c, 'engine_temp_c', NULL),
           if(new_rpm IS DISTINCT FROM mended.rpm, 'rpm', NULL),
           if(new_fuel IS DISTINCT FROM mended.fuel_pct, 'fuel_pct', NULL)), '') AS changed_columns
FROM mended
WHERE new_id <> ''
