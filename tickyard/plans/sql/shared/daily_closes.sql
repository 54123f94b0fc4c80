SELECT *, lag(day_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
FROM (
    SELECT symbol, event_ts::DATE AS trade_date,
           last(close_price ORDER BY event_ts, kafka_offset, close_price) AS day_close
    FROM ({{valid_quotes}}) GROUP BY ALL
)
