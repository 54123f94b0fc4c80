SELECT kafka_partition, kafka_offset, symbol,
       lag(state, 1, 'NORMAL') OVER (PARTITION BY symbol, kafka_partition ORDER BY kafka_offset) AS from_state,
       state AS to_state, event_ts, price AS current_price
FROM (
    SELECT DISTINCT kafka_partition, kafka_offset, symbol, event_ts, price, {{band price}} AS state
    FROM ({{priced_messages 'stock-data'}}) JOIN alert_thresholds USING (symbol)
)
QUALIFY from_state <> to_state
