WITH days AS (
    SELECT vehicle_id, event_date, avg(engine_temp_c) AS avg_temp
    FROM {{placed_readings}} WHERE engine_temp_c <= 150 GROUP BY ALL
)
SELECT d.*, count(p.avg_temp) AS baseline_days, avg(p.avg_temp) AS baseline_temp,
       d.avg_temp / nullif(baseline_temp, 0) AS temp_ratio
FROM days d
LEFT JOIN days p ON p.vehicle_id = d.vehicle_id AND d.event_date - p.event_date BETWEEN 1 AND 14
GROUP BY d.vehicle_id, d.event_date, d.avg_temp
