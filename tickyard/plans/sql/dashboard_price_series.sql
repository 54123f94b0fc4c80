SELECT row_number() OVER (ORDER BY event_ts, kafka_offset, price NULLS FIRST) AS point_no, event_ts, price
FROM (SELECT *, {{finite close_price}} AS price FROM stock_quotes WHERE symbol = 'QAVOLX' AND event_ts IS NOT NULL)
