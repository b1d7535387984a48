SELECT landed.depot, count(*) AS vehicle_count, count(latest.vehicle_id) AS current_count
FROM vehicles landed LEFT JOIN {{current_vehicles}} latest USING (source_file, line_no)
GROUP BY ALL
