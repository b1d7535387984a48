SELECT load_ts::DATE AS load_date, count(*) AS readings, count(*) - count(event_ts) AS undated,
       count(*) FILTER (delay < 0) AS clock_ahead, count(*) FILTER (delay > 3600) AS over_one_hour,
       count(DISTINCT event_ts::DATE || vehicle_id) FILTER (event_ts::DATE < load_ts::DATE)
           AS restated_days,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(load_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM telemetry)
GROUP BY load_date
