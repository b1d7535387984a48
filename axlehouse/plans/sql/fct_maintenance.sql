SELECT * EXCLUDE (parts_cost_inr, notes, load_ts, source_file, line_no), parts_cost_inr, notes
FROM maintenance
