WITH priced AS (SELECT * FROM stock_quotes WHERE symbol IS NOT NULL AND isfinite(close_price) AND close_price > 0),
official AS (
    SELECT symbol, bar_date, last(close_price ORDER BY kafka_timestamp, kafka_offset, close_price) AS official_close
    FROM priced WHERE bar_date IS NOT NULL GROUP BY ALL
),
live AS (
    SELECT symbol, event_ts::DATE AS day, max(event_ts) AS live_ts,
           last(close_price ORDER BY event_ts, kafka_offset, close_price) AS live_close
    FROM priced WHERE bar_date IS NULL GROUP BY ALL
)
SELECT official.*, live_ts, live_close, (live_close - official_close) / official_close * 100 AS difference_pct
FROM official LEFT JOIN live ON official.symbol = live.symbol AND bar_date = day
