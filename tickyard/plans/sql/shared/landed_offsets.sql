SELECT kafka_topic, kafka_partition, max(kafka_offset) AS landed_offset FROM ({{raw_rows}}) GROUP BY ALL
