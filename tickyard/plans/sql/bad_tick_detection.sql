SELECT *, {{two_decimals (close_price - local_median) / local_median * 100}} AS deviation_pct
FROM (
    SELECT symbol, event_ts, kafka_offset, close_price,
           median(close_price) OVER (PARTITION BY symbol ORDER BY event_ts, kafka_offset, close_price
                                     ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median
    FROM ({{valid_quotes}})
)
WHERE abs(deviation_pct) > 8
