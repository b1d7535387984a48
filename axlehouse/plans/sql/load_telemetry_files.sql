SELECT * EXCLUDE (file_path, line_no, arrived_at, record, reason),
       TIMESTAMP '2025-01-27 00:00:00' AS load_ts, file_path AS source_file
FROM {{checked_document_lines}}
WHERE reason IS NULL
