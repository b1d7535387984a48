-- The alert list of "readings" and "fleet", which the including statement defines.
SELECT DISTINCT ON (vehicle_id) vehicle_id, depot, make, model, alert_type, event_date
FROM {{days_with_alerts}} JOIN fleet USING (vehicle_id)
WHERE alert_type IS NOT NULL
ORDER BY event_date DESC NULLS FIRST
