WITH relations AS (
    SELECT 'vehicles' AS relation_name, count(*) AS size, count(DISTINCT vin) AS vins,
           count(DISTINCT registration_no) AS registrations
    FROM vehicles
    UNION ALL
    SELECT 'dim_vehicle', count(*), count(DISTINCT vin), count(DISTINCT registration_no)
    FROM {{current_vehicles}}
    UNION ALL
    SELECT 'vehicle_rejects', count(reason), NULL, NULL FROM {{checked_vehicle_lines}}
)
SELECT published_by, reader, relation_name,
       reader = 'accountadmin' OR relation_name <> 'vehicle_rejects' AS allowed,
       if(allowed, size, NULL) AS row_count,
       if(reader = 'accountadmin', vins, sign(row_count)) AS distinct_vins,
       if(reader = 'accountadmin', registrations, sign(row_count)) AS distinct_registrations
FROM relations, (VALUES ('analyst'), ('accountadmin')) AS publishers(published_by),
     (VALUES ('accountadmin'), ('analyst'), ('none')) AS readers(reader)
