first(close_price ORDER BY event_ts, kafka_offset, close_price) AS bar_open,
max(close_price) AS bar_high, min(close_price) AS bar_low,
last(close_price ORDER BY event_ts, kafka_offset, close_price) AS bar_close,
sum(volume)::BIGINT AS bar_volume, count(*) AS quote_count
