WITH added AS {{telemetry_backfill}},
     all_readings AS (FROM telemetry UNION ALL BY NAME FROM added)
SELECT *, EXISTS (
           FROM added
           WHERE vehicle_id IS NOT DISTINCT FROM fact.vehicle_id
             AND event_ts::DATE IS NOT DISTINCT FROM fact.event_date
       ) AS refreshed
FROM (WITH telemetry AS (FROM all_readings) FROM {{fct_telemetry_daily}}) fact
