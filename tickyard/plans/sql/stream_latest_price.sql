SELECT symbol, event_ts, price AS current_price,
       {{two_decimals (price - open_price) / nullif(open_price, 0) * 100}} AS daily_change_pct, kafka_partition, kafka_offset
FROM (SELECT *, {{json_number doc->'open'}} AS open_price FROM ({{priced_messages 'stock-data'}}))
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, kafka_offset DESC, kafka_partition DESC) = 1
