SELECT raw_id, '2025' AS folder_year, '01' AS folder_month, '22' AS folder_day, symbol, event_ts, close_price
FROM raw_quotes WHERE folder_date = DATE '2025-01-22'
