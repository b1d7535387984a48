WITH dates AS (
    SELECT day, row_number() OVER (ORDER BY day) AS position
    FROM (SELECT DISTINCT load_ts::DATE AS day FROM vehicles)
), snapshots AS (
    SELECT * FROM vehicles JOIN dates ON day = load_ts::DATE
    WHERE vehicle_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, vehicle_id ORDER BY load_ts DESC, source_file DESC, line_no DESC)
), compared AS (
    SELECT coalesce(n.position, o.position + 1) AS position,
           coalesce(n.vehicle_id, o.vehicle_id) AS vehicle_id,
           CASE WHEN o.day IS NULL THEN 'INSERT' WHEN n.day IS NULL THEN 'DELETE' ELSE 'UPDATE'
           END AS change_type,
           concat_ws(',',
               if(o.vin IS DISTINCT FROM n.vin, 'vin', NULL),
               if(o.registration_no IS DISTINCT FROM n.registration_no, 'registration_no', NULL),
               if(o.make IS DISTINCT FROM n.make, 'make', NULL),
               if(o.model IS DISTINCT FROM n.model, 'model', NULL),
               if(o.year IS DISTINCT FROM n.year, 'year', NULL),
               if(o.depot IS DISTINCT FROM n.depot, 'depot', NULL),
               if(o.status IS DISTINCT FROM n.status, 'status', NULL),
               if(o.odometer_km IS DISTINCT FROM n.odometer_km, 'odometer_km', NULL),
               if(o.fuel_type IS DISTINCT FROM n.fuel_type, 'fuel_type', NULL),
               if(o.last_updated IS DISTINCT FROM n.last_updated, 'last_updated', NULL)
           ) AS differing
    FROM snapshots o
    FULL JOIN snapshots n ON n.vehicle_id = o.vehicle_id AND n.position = o.position + 1
)
SELECT day AS snapshot_date, vehicle_id, change_type,
       if(change_type = 'UPDATE', differing, NULL) AS changed_columns
FROM compared JOIN dates USING (position)
WHERE change_type <> 'UPDATE' OR differing <> ''
