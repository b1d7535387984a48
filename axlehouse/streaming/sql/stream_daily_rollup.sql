FROM {{fct_telemetry_daily}}
