WITH documents AS (
    SELECT row_number() OVER () AS number, load_ts, try_cast(data AS JSON) AS doc FROM telemetry_raw
), members AS (
    SELECT load_ts, member.key, arg_max(member.type, member.id) AS kind
    FROM documents, json_each(doc) member
    WHERE json_type(doc) = 'OBJECT'
    GROUP BY number, load_ts, member.key
    UNION ALL
    SELECT load_ts, NULL, json_type(doc) FROM documents
    WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
)
SELECT key AS json_key,
       CASE WHEN kind IS NULL THEN 'invalid' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind)
       END AS json_type,
       count(*) AS documents, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM members
GROUP BY ALL
