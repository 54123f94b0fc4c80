SELECT *, {{tile_change}}
FROM (
    SELECT symbol,
           min(event_ts) AS start_ts, first(close_price ORDER BY event_ts, kafka_offset, close_price) AS start_price,
           max(event_ts) AS current_ts, last(close_price ORDER BY event_ts, kafka_offset, close_price) AS current_price
    FROM stock_quotes WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND isfinite(close_price) GROUP BY ALL
)
