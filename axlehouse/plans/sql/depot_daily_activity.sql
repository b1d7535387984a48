WITH assigned AS (
    SELECT DISTINCT ON (r.number) r.*, v.depot, v.status
    FROM (SELECT *, row_number() OVER () AS number FROM {{placed_readings}}) r
    LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id AND v.load_ts <= r.event_ts
    ORDER BY v.load_ts DESC, v.source_file DESC, v.line_no DESC
)
SELECT depot, status, event_date, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (harsh_braking) AS harsh_braking_events, avg(speed_kmph) AS avg_speed_kmph
FROM assigned
GROUP BY ALL
