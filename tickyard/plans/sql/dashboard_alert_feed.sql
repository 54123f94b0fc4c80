SELECT raw_id, file_path, symbol, row_number() OVER (PARTITION BY file_path, symbol ORDER BY raw_id) AS feed_position,
       alert_type, current_price, threshold, event_ts,
       CASE alert_type WHEN 'HIGH_PRICE' THEN '#ff4d4d' WHEN 'LOW_PRICE' THEN '#1f77b4' ELSE '#ffe066' END AS color
FROM raw_alerts WHERE ends_with(file_path, '.parquet')
