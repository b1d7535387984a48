SELECT * EXCLUDE (load_ts, source_file, line_no) FROM maintenance
