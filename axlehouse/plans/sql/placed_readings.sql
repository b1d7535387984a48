-- The readings that have both a vehicle and a time.
SELECT *, event_ts::DATE AS event_date
FROM telemetry
WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL
