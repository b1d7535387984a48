SELECT vehicle_id, event_date, alert_type,
       max(service_date) FILTER (service_date < event_date) AS previous_service_date,
       min(service_date) FILTER (service_date >= event_date) AS next_service_date,
       (next_service_date - event_date)::INTEGER AS days_to_service
FROM {{vehicle_days}} LEFT JOIN maintenance USING (vehicle_id)
WHERE alert_type IS NOT NULL
GROUP BY vehicle_id, event_date, alert_type
