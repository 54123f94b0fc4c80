SELECT 'raw_quotes' AS raw_table, * FROM raw_quotes UNION ALL BY NAME SELECT 'raw_alerts' AS raw_table, * FROM raw_alerts
