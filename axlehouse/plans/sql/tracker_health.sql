WITH checked AS (
    SELECT vehicle_id, [
        event_ts IS NULL,
        event_ts > load_ts OR epoch_us(load_ts) - epoch_us(event_ts) > 365 * 86400e6,
        coalesce(abs(gps_lat) > 90 OR abs(gps_lon) > 180 OR (gps_lat = 0 AND gps_lon = 0), true),
        speed_kmph + engine_temp_c + rpm + fuel_pct IS NULL,
        least(speed_kmph, engine_temp_c, rpm, fuel_pct) < 0
            OR speed_kmph > 200 OR engine_temp_c > 150 OR rpm > 10000 OR fuel_pct > 100,
        fuel_pct > 100 AND rpm > 0 AND rpm <= 100
    ] AS faults
    FROM telemetry
    WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, count(*) AS readings, count(*) FILTER (faults[1]) AS undated,
       count(*) FILTER (faults[2]) AS wrong_clock, count(*) FILTER (faults[3]) AS no_fix,
       count(*) FILTER (faults[4]) AS missing_sensor, count(*) FILTER (faults[5]) AS out_of_range,
       count(*) FILTER (faults[6]) AS rpm_and_fuel_swapped,
       count(*) FILTER (list_bool_or(faults)) / readings AS faulty_share
FROM checked
GROUP BY vehicle_id
