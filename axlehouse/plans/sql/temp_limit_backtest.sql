WITH peaks AS (
    SELECT vehicle_id, event_date, max(engine_temp_c) AS peak
    FROM {{placed_readings}}
    WHERE engine_temp_c IS NOT NULL
      AND event_date + 7 <= (SELECT max(service_date) FROM maintenance)
    GROUP BY ALL
), trials AS (
    SELECT peak, unnest(range(90, 121))::INTEGER AS limit_c,
           EXISTS (FROM maintenance WHERE vehicle_id = peaks.vehicle_id
                   AND service_date - event_date BETWEEN 1 AND 7) AS is_serviced
    FROM peaks
)
SELECT limit_c, count(*) FILTER (peak > limit_c) AS alert_days,
       count(*) FILTER (peak > limit_c AND is_serviced) AS followed_by_service,
       followed_by_service / nullif(alert_days, 0) AS precision,
       followed_by_service / nullif(count(*) FILTER (is_serviced), 0) AS recall
FROM trials
GROUP BY limit_c
