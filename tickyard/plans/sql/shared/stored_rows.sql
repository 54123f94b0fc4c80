SELECT * FROM stock_quotes UNION ALL BY NAME SELECT * FROM stock_alerts
