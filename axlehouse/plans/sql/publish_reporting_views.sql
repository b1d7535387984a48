SELECT 'dim_vehicle' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{dim_vehicle}}) AS row_count
FROM (DESCRIBE FROM {{dim_vehicle}})
UNION ALL
SELECT 'fct_telemetry' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{fct_telemetry}}) AS row_count
FROM (DESCRIBE FROM {{fct_telemetry}})
UNION ALL
SELECT 'fct_telemetry_daily' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{fct_telemetry_daily}}) AS row_count
FROM (DESCRIBE FROM {{fct_telemetry_daily}})
UNION ALL
SELECT 'fct_maintenance' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{fct_maintenance}}) AS row_count
FROM (DESCRIBE FROM {{fct_maintenance}})
UNION ALL
SELECT 'dim_date' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{dim_date}}) AS row_count
FROM (DESCRIBE FROM {{dim_date}})
UNION ALL
SELECT 'vw_active_alerts' AS view_name, string_agg(column_name, ',') AS column_names,
       (SELECT count(*) FROM {{active_alerts}}) AS row_count
FROM (DESCRIBE FROM {{active_alerts}})
