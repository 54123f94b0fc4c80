WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM ({{valid_quotes}})
)
SELECT symbol, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS quote_count,
       min(close_price) AS session_low, max(close_price) AS session_high
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY event_ts) AS session FROM marked)
GROUP BY symbol, session
