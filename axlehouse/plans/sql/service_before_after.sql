SELECT vehicle_id, service_date, work_type,
       count(earlier) AS readings_before, count(later) AS readings_after,
       avg(earlier) AS avg_temp_before, avg(later) AS avg_temp_after,
       count(*) FILTER (earlier > 105) AS high_temp_before,
       count(*) FILTER (later > 105) AS high_temp_after
FROM (
    SELECT vehicle_id, service_date, work_type,
           if(service_date - event_date BETWEEN 1 AND 7, engine_temp_c, NULL) AS earlier,
           if(event_date - service_date BETWEEN 1 AND 7, engine_temp_c, NULL) AS later
    FROM {{visits}} JOIN {{placed_readings}} USING (vehicle_id)
)
GROUP BY ALL
HAVING readings_before + readings_after > 0
