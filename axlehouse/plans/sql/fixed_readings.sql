-- The readings that have a usable position.
FROM telemetry
WHERE abs(gps_lat) <= 90 AND abs(gps_lon) <= 180 AND NOT (gps_lat = 0 AND gps_lon = 0)
