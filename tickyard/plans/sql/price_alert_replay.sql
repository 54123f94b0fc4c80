SELECT symbol, state || '_PRICE' AS alert_type, close_price AS current_price,
       if(state = 'HIGH', high_limit, low_limit) AS threshold, event_ts, kafka_partition, kafka_offset
FROM (SELECT *, {{band close_price}} AS state FROM stock_quotes JOIN alert_thresholds USING (symbol))
WHERE isfinite(close_price) AND state <> 'NORMAL'
