SELECT role_name, vehicle_id,
       if(role_name ILIKE 'accountadmin', vin, repeat('*', 12)) AS vin,
       if(role_name ILIKE 'accountadmin', registration_no, repeat('*', 6)) AS registration_no
FROM (
    SELECT unnest(['accountadmin', 'ACCOUNTADMIN', 'analyst', NULL]) AS role_name, *
    FROM {{current_vehicles}}
)
