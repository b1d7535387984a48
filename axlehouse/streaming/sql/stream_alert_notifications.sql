SELECT vehicle_id, event_date,
       unnest(list_where(['High Temp', 'Low Fuel', 'Harsh Braking'], [is_hot, is_low, is_harsh]))
           AS alert_type,
       depot, make, model
FROM {{vehicle_days}} JOIN {{current_vehicles}} USING (vehicle_id)
