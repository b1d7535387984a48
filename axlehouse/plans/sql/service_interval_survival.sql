WITH intervals AS (
    SELECT make, lead(service_date) OVER (PARTITION BY vehicle_id ORDER BY service_date) AS ended,
           coalesce(ended, (SELECT max(service_date) FROM maintenance)) - service_date AS days
    FROM (SELECT DISTINCT vehicle_id, service_date FROM maintenance WHERE service_date IS NOT NULL)
    JOIN {{current_vehicles}} USING (vehicle_id)
), steps AS (
    SELECT make, days::INTEGER AS interval_days,
           (SELECT count(*) FROM intervals
            WHERE make IS NOT DISTINCT FROM i.make AND days >= i.days) AS at_risk,
           count(*) AS serviced
    FROM intervals i
    WHERE ended IS NOT NULL
    GROUP BY make, days
)
SELECT *,
       product(1 - serviced / at_risk) OVER (PARTITION BY make ORDER BY interval_days) AS survival
FROM steps
