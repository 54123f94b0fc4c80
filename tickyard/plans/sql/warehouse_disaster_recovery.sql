WITH {{raw_cells}},
logged AS (SELECT DISTINCT * FROM ({{messages}}) WHERE kafka_topic = 'stock-data'),
offers AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, event_ts, close_price,
           if(loaded_at < TIMESTAMP '2025-01-13', 1, 4) AS choice
    FROM stock_quotes
    UNION ALL
    SELECT kafka_topic, kafka_partition, kafka_offset, event_ts, close_price,
           if(raw_id = min(raw_id) FILTER (is_good) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset), 2, 4)
    FROM checked_quotes
    UNION ALL
    SELECT kafka_topic, kafka_partition, kafka_offset, event_ts, {{to_double doc->>'close'}},
           if(length(symbol) <= 10 AND coalesce(length(doc->>'source'), 0) <= 50
              AND ((doc->>'timestamp') IS NULL OR event_ts IS NOT NULL)
              AND ((doc->>'date') IS NULL OR {{to_date doc->>'date'}} IS NOT NULL)
              AND ((doc->>'open') IS NULL OR {{to_double doc->>'open'}} IS NOT NULL)
              AND ((doc->>'high') IS NULL OR {{to_double doc->>'high'}} IS NOT NULL)
              AND ((doc->>'low') IS NULL OR {{to_double doc->>'low'}} IS NOT NULL)
              AND ((doc->>'close') IS NULL OR {{to_double doc->>'close'}} IS NOT NULL)
              AND ((doc->>'volume') IS NULL OR {{to_bigint doc->>'volume'}} IS NOT NULL)
              AND ((doc->>'processed_at') IS NULL OR {{to_timestamp doc->>'processed_at'}} IS NOT NULL), 3, 4)
    FROM logged
)
SELECT kafka_topic, kafka_partition, kafka_offset, ['backup', 'raw', 'log', 'unrecovered'][choice] AS origin,
       count(*) FILTER (choice < 4) AS restored_rows, max(event_ts) FILTER (choice < 4) AS event_ts,
       max({{finite close_price}}) FILTER (choice < 4) AS close_price
FROM (FROM offers QUALIFY choice = min(choice) OVER (PARTITION BY kafka_topic, kafka_partition, kafka_offset))
GROUP BY ALL
