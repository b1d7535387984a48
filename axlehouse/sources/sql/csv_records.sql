-- The staged CSV lines that are records, with their fields unquoted; null if the quoting is broken.
WITH records AS (
    SELECT file_path, line_no, arrived_at, regexp_replace(line_text, '\r$', '') AS record
    FROM csv_stage
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, '\s*')
)
SELECT *,
       CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
           [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                 ELSE nullif(field, '') END
            FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
       END AS f
FROM records
