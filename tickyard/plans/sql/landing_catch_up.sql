SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, data_type, folder_date, symbol
FROM ({{messages}}) LEFT JOIN ({{landed_offsets}}) USING (kafka_topic, kafka_partition)
WHERE data_type IS NOT NULL AND symbol IS NOT NULL AND coalesce(kafka_offset > landed_offset, true)
