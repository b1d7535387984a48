WITH documents AS (FROM telemetry_raw), failures AS (
    SELECT load_ts::DATE AS load_date, 'bad_value' AS reason, bad_column AS column_name
    FROM {{typed_documents}} WHERE bad_column IS NOT NULL
    UNION ALL
    SELECT load_ts::DATE, 'bad_json', NULL FROM documents WHERE json_valid(data) IS NOT TRUE
)
SELECT *, count(*) AS documents,
       count(*) / (SELECT count(*) FROM telemetry_raw WHERE load_ts::DATE = load_date)
           AS share_of_day
FROM failures
GROUP BY load_date, reason, column_name
