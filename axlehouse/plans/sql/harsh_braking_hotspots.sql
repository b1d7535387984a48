SELECT floor(gps_lat * 100)::INTEGER AS cell_lat, floor(gps_lon * 100)::INTEGER AS cell_lon,
       count(*) AS readings, count(*) FILTER (harsh_braking) AS harsh_braking_events,
       count(DISTINCT vehicle_id) FILTER (harsh_braking) AS braking_vehicles,
       harsh_braking_events / readings AS braking_rate
FROM {{fixed_readings}}
GROUP BY cell_lat, cell_lon
HAVING bool_or(harsh_braking)
