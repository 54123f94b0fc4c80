SELECT * FROM ({{messages}})
WHERE kafka_topic = $value AND symbol IS NOT NULL AND price IS NOT NULL AND event_ts IS NOT NULL
