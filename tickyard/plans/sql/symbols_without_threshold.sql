SELECT symbol, count(*) AS quote_count, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM stock_quotes ANTI JOIN alert_thresholds USING (symbol)
WHERE symbol IS NOT NULL GROUP BY ALL
