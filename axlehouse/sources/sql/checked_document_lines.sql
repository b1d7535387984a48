-- Each line of the telemetry files that is not blank, and a reason if it must be rejected.
SELECT file_path, line_no, arrived_at, regexp_replace(line_text, '\r$', '') AS record,
       line_text AS data, if(json_valid(line_text), NULL, 'bad_json') AS reason
FROM json_stage
WHERE regexp_full_match(file_path, '.*telemetry_batch.*[.]json')
  AND NOT regexp_full_match(line_text, '\s*')
