-- Each vehicle-day of "readings", which the including statement defines, with its alerts.
SELECT vehicle_id, event_ts::DATE AS event_date,
       count(*) FILTER (engine_temp_c > 105) > 0 AS is_hot,
       count(*) FILTER (fuel_pct < 15) > 0 AS is_low,
       count(*) FILTER (harsh_braking) >= 4 AS is_harsh,
       CASE WHEN is_hot THEN 'High Temp' WHEN is_low THEN 'Low Fuel'
            WHEN is_harsh THEN 'Harsh Braking'
       END AS alert_type
FROM readings
GROUP BY vehicle_id, event_ts::DATE
