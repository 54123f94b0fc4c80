WITH bucketed AS (
    SELECT *, ((t - min(t) OVER symbols) * 200 // (max(t) OVER symbols - min(t) OVER symbols + 1))::INTEGER AS bucket
    FROM (SELECT *, epoch_us(event_ts)::HUGEINT AS t FROM ({{valid_quotes}}))
    WINDOW symbols AS (PARTITION BY symbol)
)
SELECT symbol, bucket, count(*) AS points,
       min(close_price) AS min_price, first(event_ts ORDER BY close_price, event_ts) AS min_ts,
       max(close_price) AS max_price, first(event_ts ORDER BY close_price DESC, event_ts) AS max_ts
FROM bucketed GROUP BY ALL
