SELECT *, {{json_text doc->'symbol'}} AS symbol, {{to_timestamp doc->>'timestamp'}} AS event_ts,
       CASE kafka_topic WHEN 'stock-data' THEN {{json_number doc->'close'}}
                        ELSE {{json_number doc->'current_price'}} END AS price,
       CASE kafka_topic WHEN 'stock-data' THEN 'stock-data' WHEN 'stock-alerts' THEN 'alerts' END AS data_type,
       epoch_ms(kafka_timestamp)::DATE AS folder_date
FROM (SELECT *, try(decode(msg_value)) AS utf8, {{json_object utf8}} AS doc FROM topic_records)
