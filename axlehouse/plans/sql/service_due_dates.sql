WITH visits AS (
    SELECT DISTINCT vehicle_id, lower(trim(work_type)) AS work_type, service_date
    FROM {{latest_work_orders}}
    WHERE vehicle_id IS NOT NULL AND work_type IS NOT NULL AND service_date IS NOT NULL
), usual AS (
    SELECT work_type, count(gap) AS intervals,
           -- Five imagined intervals with a spread of 1.6 are added to the real ones.
           if(intervals * (quantile_cont(gap, 0.75) - quantile_cont(gap, 0.25)) + 8 * median(gap)
              <= (intervals + 5) * median(gap), median(gap), NULL) AS usual_days
    FROM (
        SELECT work_type, service_date - lag(service_date) OVER (
                   PARTITION BY vehicle_id, work_type ORDER BY service_date) AS gap
        FROM visits
    )
    GROUP BY work_type
)
SELECT vehicle_id, work_type, max(service_date) AS last_service_date, intervals, usual_days,
       last_service_date + ceil(usual_days)::INTEGER AS due_date,
       ((SELECT max(service_date) FROM visits) - due_date)::INTEGER AS days_overdue
FROM visits JOIN usual USING (work_type) JOIN {{current_vehicles}} USING (vehicle_id)
WHERE upper(trim(status)) IS DISTINCT FROM 'RETIRED'
GROUP BY vehicle_id, work_type, intervals, usual_days
