SELECT vehicle_id, repeat('*', 12) AS vin, repeat('*', 6) AS registration_no, make, model, year,
       depot, fuel_type, odometer_km, status, last_updated
FROM {{current_vehicles}}
