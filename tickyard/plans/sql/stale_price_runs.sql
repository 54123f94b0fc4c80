WITH numbered AS (
    SELECT symbol, event_ts, close_price AS price,
           row_number() OVER (PARTITION BY symbol ORDER BY event_ts, kafka_offset, close_price) AS place
    FROM ({{valid_quotes}}) WHERE event_ts::TIME >= TIME '14:30:00' AND event_ts::TIME < TIME '21:00:00'
)
SELECT symbol, min(event_ts) AS run_start, max(event_ts) AS run_end, price, count(*) AS quote_count
FROM (SELECT *, place - row_number() OVER (PARTITION BY symbol, price ORDER BY place) AS run FROM numbered)
GROUP BY symbol, event_ts::DATE, price, run
HAVING count(DISTINCT event_ts) >= 3 AND run_end >= run_start + INTERVAL 15 MINUTE
