WITH counts AS (
    SELECT target, file_path, count(line_no) AS parsed, count(reason) AS rejected
    FROM {{wanted_files}} LEFT JOIN {{checked_lines}} USING (target, file_path)
    GROUP BY ALL
)
SELECT target, file_path,
       CASE rejected WHEN 0 THEN 'LOADED' WHEN parsed THEN 'LOAD_FAILED' ELSE 'PARTIALLY_LOADED'
       END AS status,
       parsed AS rows_parsed, parsed - rejected AS rows_loaded, rejected AS rows_rejected
FROM counts
