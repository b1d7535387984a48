WITH RECURSIVE claims AS (
    SELECT DISTINCT vehicle_id, kind,
           translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS tidy
    FROM (SELECT vehicle_id, unnest([1, 2]) AS kind, unnest([vin, registration_no]) AS text
          FROM vehicles)
    WHERE vehicle_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.vehicle_id AS one, b.vehicle_id AS other
    FROM claims a JOIN claims b USING (kind, tidy)
    WHERE tidy <> ''
), reach (vehicle_id, reached) AS (
    SELECT vehicle_id, vehicle_id FROM claims
    UNION SELECT vehicle_id, other FROM reach JOIN links ON one = reached
)
SELECT vehicle_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
