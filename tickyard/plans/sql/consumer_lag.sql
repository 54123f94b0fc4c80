SELECT kafka_topic, kafka_partition, max(kafka_offset) AS end_offset, landed_offset,
       count(DISTINCT kafka_offset) FILTER (pending) AS pending_messages,
       coalesce(max(kafka_timestamp) - min(kafka_timestamp) FILTER (pending), 0) AS lag_ms
FROM (
    SELECT *, coalesce(kafka_offset > landed_offset, true) AS pending
    FROM topic_records LEFT JOIN ({{landed_offsets}}) USING (kafka_topic, kafka_partition)
)
WHERE kafka_topic IN ('stock-data', 'stock-alerts') GROUP BY ALL
