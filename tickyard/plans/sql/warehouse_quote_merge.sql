WITH {{raw_cells}},
known AS (SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, 'skipped' AS action FROM stock_quotes)
SELECT kafka_topic, kafka_partition, kafka_offset, coalesce(action, 'inserted') AS action,
       raw_id, symbol, event_ts, close_price
FROM checked_quotes LEFT JOIN known USING (kafka_topic, kafka_partition, kafka_offset)
WHERE is_good
QUALIFY raw_id = min(raw_id) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset)
