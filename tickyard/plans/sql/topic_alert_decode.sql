SELECT DISTINCT kafka_partition, kafka_offset, symbol, {{json_text doc->'alert_type'}} AS alert_type,
       price AS current_price, {{json_number doc->'threshold'}} AS threshold, event_ts
FROM ({{messages}}) WHERE kafka_topic = 'stock-alerts' AND doc IS NOT NULL
