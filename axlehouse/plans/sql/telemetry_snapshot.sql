WITH documents AS (FROM telemetry_raw)
SELECT * EXCLUDE (is_reading, bad_column, load_ts) FROM {{typed_documents}} WHERE bad_column IS NULL
