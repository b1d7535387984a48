WITH weeks AS (
    SELECT depot, date_trunc('week', event_date)::DATE AS week_start,
           count(DISTINCT vehicle_id) AS vehicles, count(*) AS vehicle_days,
           count(alert_type) AS alert_days, count(alert_type) / count(*) AS alert_rate
    FROM {{vehicle_days}} JOIN {{current_vehicles}} USING (vehicle_id)
    GROUP BY ALL
)
SELECT w.*, p.alert_rate AS previous_rate,
       (SELECT 1 + count(*) FROM weeks
        WHERE week_start = w.week_start AND alert_rate > w.alert_rate)::INTEGER AS depot_rank
FROM weeks w
LEFT JOIN weeks p ON p.depot IS NOT DISTINCT FROM w.depot AND p.week_start = w.week_start - 7
