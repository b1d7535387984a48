WITH kept AS (
    SELECT work_type, list_distinct(flatten(list(dtc_codes))) AS codes,
           count(*) OVER (PARTITION BY work_type) AS visits, count(*) OVER () AS all_visits
    FROM {{visits}} JOIN {{placed_readings}} USING (vehicle_id)
    WHERE service_date - event_date BETWEEN 1 AND 7
    GROUP BY vehicle_id, service_date, work_type
)
SELECT work_type, code, count(*) AS visits_with_code, visits,
       (count(*) / visits) / (sum(count(*)) OVER (PARTITION BY code) / all_visits) AS lift
FROM (SELECT *, unnest(codes) AS code FROM kept)
GROUP BY work_type, code, visits, all_visits
