-- Each vehicle, day and kind of work that the log mentions, once.
SELECT DISTINCT vehicle_id, service_date, work_type
FROM maintenance
WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL AND work_type IS NOT NULL
