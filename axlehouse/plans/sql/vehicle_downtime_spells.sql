WITH spans AS (
    SELECT vehicle_id, service_date::TIMESTAMP AS began,
           service_date + to_seconds(round(downtime_hours * 3600)) AS ended
    FROM {{latest_work_orders}}
    WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL
      AND downtime_hours > 0 AND downtime_hours <= 8760
), starts AS (
    SELECT DISTINCT vehicle_id, began AS spell_start
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans WHERE vehicle_id = s.vehicle_id AND began < s.began AND ended >= s.began)
)
SELECT spans.vehicle_id, spell_start, max(ended) AS spell_end, count(*) AS work_orders,
       epoch(spell_end - spell_start) / 3600 AS off_road_hours
FROM spans ASOF JOIN starts ON spans.vehicle_id = starts.vehicle_id AND began >= spell_start
GROUP BY spans.vehicle_id, spell_start
