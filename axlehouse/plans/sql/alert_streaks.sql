SELECT vehicle_id, min(event_date) AS streak_start, max(event_date) AS streak_end,
       count(*) AS alert_days, count(*) FILTER (is_hot) AS high_temp_days,
       count(*) FILTER (is_low) AS low_fuel_days, count(*) FILTER (is_harsh) AS harsh_braking_days
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_date)::INTEGER AS position
    FROM {{vehicle_days}}
    WHERE alert_type IS NOT NULL
)
GROUP BY vehicle_id, event_date - position
