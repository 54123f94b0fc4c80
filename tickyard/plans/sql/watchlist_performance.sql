SELECT *, 100 * product(1 + daily_return) OVER (PARTITION BY watchlist_id ORDER BY trade_date) AS index_value
FROM ({{watchlist_returns}})
