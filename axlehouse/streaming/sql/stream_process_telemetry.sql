FROM {{telemetry_backfill}}
