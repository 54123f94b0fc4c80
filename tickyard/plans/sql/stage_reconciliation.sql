WITH sightings AS (
    SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, 'topic' AS stage FROM topic_records
    UNION ALL SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, 'raw' FROM ({{raw_rows}})
    UNION ALL SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, 'warehouse' FROM ({{stored_rows}})
),
messages AS (
    SELECT kafka_topic, epoch_ms(min(kafka_timestamp))::DATE AS sent_date, bool_or(stage = 'topic') AS in_topic,
           bool_or(stage = 'raw') AS in_raw, bool_or(stage = 'warehouse') AS in_warehouse,
           count(*) > count(DISTINCT stage) AS is_repeated
    FROM sightings GROUP BY kafka_topic, kafka_partition, kafka_offset
)
SELECT kafka_topic, sent_date, in_topic, in_raw, in_warehouse,
       count(*) AS messages, count(*) FILTER (is_repeated) AS repeated_messages
FROM messages GROUP BY ALL
