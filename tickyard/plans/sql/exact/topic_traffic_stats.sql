SELECT kafka_topic, grain, date_trunc(grain, sent_at) AS period_start, count(*) AS record_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, max(in_second) AS peak_per_second,
       count(DISTINCT msg_key) AS exact_keys
FROM (
    SELECT *, unnest(['hour', 'day']) AS grain, epoch_ms(kafka_timestamp) AS sent_at,
           count(*) OVER (PARTITION BY kafka_topic, date_trunc('second', epoch_ms(kafka_timestamp))) AS in_second
    FROM topic_records
)
GROUP BY ALL
