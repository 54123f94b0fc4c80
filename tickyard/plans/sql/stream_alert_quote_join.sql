SELECT DISTINCT a.kafka_partition AS alert_partition, a.kafka_offset AS alert_offset, a.symbol, a.price AS current_price,
       a.event_ts AS alert_ts, q.kafka_partition AS quote_partition, q.kafka_offset AS quote_offset, q.event_ts AS quote_ts
FROM ({{priced_messages 'stock-alerts'}}) a LEFT JOIN ({{priced_messages 'stock-data'}}) q
     ON a.symbol = q.symbol AND a.price = q.price AND a.event_ts BETWEEN q.event_ts AND q.event_ts + INTERVAL 10 SECOND
