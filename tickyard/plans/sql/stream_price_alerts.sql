SELECT kafka_partition, kafka_offset, symbol, state || '_PRICE' AS alert_type, price AS current_price,
       if(state = 'HIGH', high_limit, low_limit) AS threshold, event_ts
FROM (SELECT *, {{band price}} AS state FROM ({{priced_messages 'stock-data'}}) JOIN alert_thresholds USING (symbol))
WHERE state <> 'NORMAL'
