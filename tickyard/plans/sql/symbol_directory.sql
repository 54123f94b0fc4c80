SELECT symbol, row_number() OVER (ORDER BY symbol) AS list_position,
       bool_or(is_quote) AS has_quotes, bool_or(NOT is_quote) AS has_alerts
FROM (SELECT symbol, true AS is_quote FROM stock_quotes UNION SELECT symbol, false FROM stock_alerts)
WHERE symbol IS NOT NULL GROUP BY symbol
