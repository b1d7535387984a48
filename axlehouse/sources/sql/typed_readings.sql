-- The processed readings of "documents", which the including statement defines.
SELECT vehicle_id, event_ts, speed_kmph, engine_temp_c, rpm, fuel_pct, harsh_braking
FROM {{typed_documents}}
WHERE is_reading
