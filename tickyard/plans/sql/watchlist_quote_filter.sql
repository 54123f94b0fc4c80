SELECT symbol, event_ts, close_price, kafka_partition, kafka_offset, watchers
FROM stock_quotes JOIN (SELECT symbol, count(*) AS watchers FROM ({{watchlist_members}}) GROUP BY ALL) USING (symbol)
