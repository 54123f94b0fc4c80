WITH quotes AS ({{poll_quotes}})
SELECT poll_id, 'stock-data' AS topic, symbol, event_ts, price, open_price, high_price, low_price, volume,
       provider AS data_source
FROM quotes
UNION ALL BY NAME
SELECT poll_id, 'stock-alerts' AS topic, symbol, event_ts, price, state || '_PRICE' AS alert_type,
       if(state = 'HIGH', high_limit, low_limit) AS threshold
FROM quotes WHERE state <> 'NORMAL'
