WITH calendar AS (
    SELECT unnest(generate_series(min(service_date), max(greatest(service_date, load_ts::DATE)),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM maintenance WHERE service_date IS NOT NULL
), fleet AS (
    -- Each vehicle's last row by each day. The first snapshot also stands for the days before it.
    SELECT day, vehicle_id, depot, status
    FROM calendar
    JOIN vehicles ON load_ts::DATE <= greatest(day, (SELECT min(load_ts)::DATE FROM vehicles))
    WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, vehicle_id ORDER BY load_ts DESC, source_file DESC, line_no DESC) = 1
), downtime AS (
    SELECT vehicle_id, spell_start::DATE + number AS day,
           least(24, off_road_hours - 24 * number) AS hours
    FROM (SELECT *, unnest(range(ceil(off_road_hours / 24)::INTEGER))::INTEGER AS number
          FROM {{vehicle_downtime_spells}})
), active AS (
    SELECT * FROM fleet LEFT JOIN downtime USING (vehicle_id, day)
    WHERE upper(trim(status)) IS DISTINCT FROM 'RETIRED'
), depots AS (
    SELECT DISTINCT depot FROM vehicles WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, load_ts ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT depots.depot, calendar.day, count(vehicle_id) AS vehicles, count(hours) AS vehicles_off_road,
       coalesce(sum(hours), 0) AS off_road_hours,
       1 - off_road_hours / 24 / nullif(vehicles, 0) AS availability
FROM depots CROSS JOIN calendar
LEFT JOIN active ON active.depot IS NOT DISTINCT FROM depots.depot AND active.day = calendar.day
GROUP BY depots.depot, calendar.day
