SELECT kafka_topic, kafka_partition, kafka_offset, kafka_timestamp, data_type, folder_date, symbol, price
FROM ({{messages}}) WHERE data_type IS NOT NULL AND symbol IS NOT NULL
