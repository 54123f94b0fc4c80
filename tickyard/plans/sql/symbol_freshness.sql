WITH timed AS (
    SELECT symbol, event_ts, (epoch_us(ingested_at) - epoch_us(event_ts)) / 1e6 AS delay,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts))) / 1e6 AS gap
    FROM stock_quotes WHERE symbol IS NOT NULL AND event_ts IS NOT NULL
)
SELECT symbol, max(event_ts) AS last_event_ts,
       (epoch_us(TIMESTAMP '2025-01-16') - epoch_us(max(event_ts))) / 1e6 AS age_seconds,
       nullif(max(gap), 0) AS longest_gap_seconds, avg(delay) AS mean_lag_seconds, max(delay) AS max_lag_seconds
FROM timed GROUP BY symbol
