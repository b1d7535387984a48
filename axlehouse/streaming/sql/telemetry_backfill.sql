WITH documents AS (FROM telemetry_raw)
FROM {{typed_readings}}
