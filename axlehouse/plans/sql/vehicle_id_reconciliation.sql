WITH issues AS (
    SELECT vehicle_id, 'unregistered' AS issue
    FROM (SELECT vehicle_id FROM telemetry UNION SELECT vehicle_id FROM maintenance
          EXCEPT SELECT vehicle_id FROM vehicles)
    UNION ALL
    SELECT vehicle_id, 'silent'
    FROM (SELECT vehicle_id FROM vehicles EXCEPT SELECT vehicle_id FROM telemetry)
)
SELECT *,
       (SELECT count(*) FROM telemetry WHERE vehicle_id = issues.vehicle_id) AS readings,
       (SELECT count(*) FROM maintenance WHERE vehicle_id = issues.vehicle_id) AS order_rows,
       (SELECT max(event_ts) FROM telemetry WHERE vehicle_id = issues.vehicle_id) AS last_event_ts
FROM issues
WHERE vehicle_id IS NOT NULL
