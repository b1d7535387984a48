-- The checked records of all three feeds.
SELECT 'vehicles' AS target, * FROM {{checked_vehicle_lines}}
UNION ALL BY NAME SELECT 'maintenance' AS target, * FROM {{checked_order_lines}}
UNION ALL BY NAME SELECT 'telemetry_raw' AS target, * FROM {{checked_document_lines}}
