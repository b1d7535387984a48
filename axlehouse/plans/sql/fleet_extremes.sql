SELECT max(engine_temp_c) AS hottest_temp, min(fuel_pct) AS lowest_fuel,
       (SELECT max(harsh_braking_events) FROM {{fct_telemetry_daily}}) AS most_braking_events
FROM telemetry
