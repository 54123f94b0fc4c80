WITH signals AS (
    SELECT row_number() OVER () AS signal, * FROM stock_alerts
    WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND isfinite(current_price) AND current_price > 0
)
SELECT a.symbol, alert_type, a.kafka_offset, a.event_ts AS alert_ts, current_price AS alert_price,
       q.event_ts AS later_ts, close_price AS later_price, (close_price - current_price) / current_price * 100 AS change_pct
FROM signals a LEFT JOIN ({{valid_quotes}}) q
     ON q.symbol = a.symbol AND q.event_ts > a.event_ts AND q.event_ts <= a.event_ts + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY signal ORDER BY q.event_ts DESC, q.kafka_offset DESC, close_price DESC) = 1
