SELECT symbol, event_ts, bar_date, processed_at, data_source, close_price, volume, kafka_partition, kafka_offset,
       count(*) OVER quote AS copies
FROM stock_quotes
WINDOW quote AS (PARTITION BY symbol, event_ts, bar_date, processed_at, data_source)
QUALIFY row_number() OVER (quote ORDER BY kafka_timestamp, kafka_partition, kafka_offset, close_price, volume) = 1
