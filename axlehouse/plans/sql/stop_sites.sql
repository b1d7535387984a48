WITH RECURSIVE stops AS (
    SELECT *, floor(gps_lat * 1000)::INTEGER AS y, floor(gps_lon * 1000)::INTEGER AS x
    FROM {{fixed_readings}}
    WHERE speed_kmph = 0
), dense AS (
    SELECT y, x FROM stops GROUP BY ALL HAVING count(*) >= 3
), touching AS (
    SELECT [a.y, a.x] AS one, [b.y, b.x] AS other
    FROM dense a JOIN dense b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) <= 1
), reach (y, x, reached) AS (
    SELECT y, x, [y, x] FROM dense
    UNION SELECT y, x, other FROM reach JOIN touching ON one = reached
)
SELECT site[1] AS cell_lat, site[2] AS cell_lon, count(DISTINCT (y, x)) AS cells,
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       avg(gps_lat) AS center_lat, avg(gps_lon) AS center_lon
FROM stops JOIN (SELECT y, x, min(reached) AS site FROM reach GROUP BY ALL) USING (y, x)
GROUP BY site
