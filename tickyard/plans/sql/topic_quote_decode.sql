WITH quotes AS (
    SELECT *, (doc->>'date') IS NOT NULL AS is_daily, if(is_daily, {{to_date doc->>'date'}}::TIMESTAMP, event_ts) AS moment
    FROM ({{messages}}) WHERE kafka_topic = 'stock-data' AND doc IS NOT NULL
)
SELECT DISTINCT kafka_partition, kafka_offset, symbol, if(is_daily, 'daily', 'tick') AS granularity,
       moment AS event_ts, moment::DATE AS trade_date, {{json_number doc->'open'}} AS open_price,
       {{json_number doc->'high'}} AS high_price, {{json_number doc->'low'}} AS low_price, price AS close_price,
       {{json_whole doc->'volume'}} AS volume, {{json_text doc->'source'}} AS data_source
FROM quotes
