SELECT *, {{two_decimals (day_close - day_open) / nullif(day_open, 0) * 100}} AS daily_change_pct
FROM (SELECT {{day_values}} FROM ({{stock_data}}) GROUP BY ALL)
ORDER BY symbol, trade_date DESC
