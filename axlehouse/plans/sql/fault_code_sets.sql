WITH RECURSIVE contents AS (
    SELECT DISTINCT vehicle_id, event_date, unnest(list_distinct(dtc_codes)) AS code
    FROM {{placed_readings}}
), total AS (
    SELECT count(DISTINCT (vehicle_id, event_date)) AS all_baskets FROM contents
), common AS (
    SELECT * FROM contents QUALIFY 100 * count(*) OVER (PARTITION BY code) >= (FROM total)
), sets (vehicle_id, event_date, items) AS (
    SELECT vehicle_id, event_date, [code] FROM common
    UNION ALL
    SELECT vehicle_id, event_date, list_append(items, code)
    FROM sets JOIN common USING (vehicle_id, event_date)
    WHERE code > items[-1] AND len(items) < 4
)
SELECT array_to_string(items, ',') AS codes, len(items)::INTEGER AS set_size, count(*) AS baskets,
       count(*) / (FROM total) AS support
FROM sets
GROUP BY items
HAVING baskets >= 5 AND 100 * baskets >= (FROM total)
