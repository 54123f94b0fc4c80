SELECT 'stock_quotes' AS object_name, 'table' AS object_type, count(*) AS row_count FROM stock_quotes
UNION ALL SELECT 'stock_alerts', 'table', count(*) FROM stock_alerts
UNION ALL SELECT 'latest_stock_prices', 'view', count(*) FROM (SELECT DISTINCT symbol FROM ({{stock_data}}))
UNION ALL SELECT 'daily_stock_summary', 'view', count(*)
          FROM (SELECT DISTINCT symbol, event_ts::DATE FROM ({{stock_data}}))
UNION ALL SELECT 'recent_alerts', 'view', count(*) FROM stock_alerts WHERE event_ts >= TIMESTAMP '2025-01-09'
