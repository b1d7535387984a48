WITH old AS (SELECT * EXCLUDE (load_ts, source_file, line_no) FROM {{current_vehicles}}),
     new AS {{staged_vehicles}}
SELECT *, 'kept' AS merge_action FROM old ANTI JOIN new USING (vehicle_id)
UNION ALL SELECT *, 'updated' FROM new SEMI JOIN old USING (vehicle_id)
UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN old USING (vehicle_id)
