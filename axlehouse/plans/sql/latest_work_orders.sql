SELECT * EXCLUDE (load_ts, source_file, line_no),
       if(work_order_id IS NULL, 1, count(*) OVER (PARTITION BY work_order_id)) AS versions
FROM maintenance
QUALIFY work_order_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY work_order_id ORDER BY load_ts DESC, source_file DESC, line_no DESC)
