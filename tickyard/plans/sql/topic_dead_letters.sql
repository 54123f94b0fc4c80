SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset,
       CASE WHEN data_type IS NULL THEN 'unknown_topic'
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN event_ts IS NULL AND (data_type = 'alerts' OR (doc->>'date') IS NULL) THEN 'bad_time' END AS reason,
       coalesce(octet_length(msg_value), 0) AS value_bytes
FROM ({{messages}}) WHERE reason IS NOT NULL
