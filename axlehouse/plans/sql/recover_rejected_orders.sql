WITH split AS (
    SELECT file_path, line_no,
           CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),){9}')
                THEN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
                WHEN regexp_full_match(record || ';', '(("([^"]|"")*"|[^";]*);){9}')
                THEN regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
           END AS quoted,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), nullif(x, '')) FOR x IN quoted] AS f
    FROM {{checked_order_lines}}
    WHERE reason IS NOT NULL
), numbers AS (
    SELECT *, [if(regexp_full_match(
                      x, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|\d{1,3}(,\d{3})+(\.\d*)?)'),
                  replace(x, ',', ''), NULL) FOR x IN f] AS n
    FROM split WHERE f IS NOT NULL
), passing AS (
    SELECT file_path, line_no, f[1] AS work_order_id, f[2] AS vehicle_id,
           CASE WHEN regexp_full_match(f[3], '\d{4}(-\d\d-|/\d\d/)\d\d')
                THEN try_strptime(replace(f[3], '/', '-'), '%Y-%m-%d')
                WHEN regexp_full_match(f[3], '\d\d-\d\d-\d{4}') THEN try_strptime(f[3], '%d-%m-%Y')
           END::DATE AS service_date,
           f[4] AS work_type, f[5] AS technician,
           try_cast(n[6] AS DOUBLE) AS labour_hours,
           try_cast(n[7] AS DECIMAL(38, 0)) AS parts_cost_inr,
           try_cast(n[8] AS DOUBLE) AS downtime_hours,
           f[9] AS notes
    FROM numbers
    WHERE (f[3] IS NULL OR service_date IS NOT NULL) AND (f[6] IS NULL OR labour_hours IS NOT NULL)
      AND (f[7] IS NULL OR parts_cost_inr IS NOT NULL)
      AND (f[8] IS NULL OR downtime_hours IS NOT NULL)
)
SELECT file_path, line_no, passing.line_no IS NOT NULL AS recovered,
       passing.* EXCLUDE (file_path, line_no)
FROM split LEFT JOIN passing USING (file_path, line_no)
