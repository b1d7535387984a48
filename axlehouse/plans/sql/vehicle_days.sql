-- The dated days of identified vehicles, with their alerts.
WITH readings AS {{placed_readings}}
FROM {{days_with_alerts}}
