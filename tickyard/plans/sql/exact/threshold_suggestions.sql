SELECT symbol, count(*) AS quote_count, low_limit, high_limit,
       avg(({{band close_price}} <> 'NORMAL')::INTEGER) FILTER (high_limit IS NOT NULL) AS firing_share,
       list(close_price ORDER BY close_price) AS prices
FROM ({{valid_quotes}}) LEFT JOIN alert_thresholds USING (symbol)
GROUP BY symbol, low_limit, high_limit
