WITH offsets AS (
    SELECT kafka_topic, kafka_partition, kafka_offset FROM ({{raw_rows}})
    UNION SELECT kafka_topic, kafka_partition, kafka_offset FROM ({{stored_rows}})
)
SELECT kafka_topic, kafka_partition,
       lag(kafka_offset) OVER (PARTITION BY kafka_topic, kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
       kafka_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM offsets
QUALIFY missing_count > 0
