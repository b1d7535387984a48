SELECT DISTINCT day AS date_key, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       strftime(day, '%b') AS month_name, quarter(day)::INTEGER AS quarter,
       strftime(day, '%a') AS day_name, day - (isodow(day) - 1)::INTEGER AS week_start
FROM (SELECT event_ts::DATE AS day FROM telemetry UNION ALL SELECT service_date FROM maintenance)
WHERE day IS NOT NULL
