SELECT * FROM stock_quotes
WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND isfinite(close_price) AND close_price > 0
