WITH {{series}}
SELECT 0::BIGINT AS kafka_partition, poll_id AS kafka_offset, symbol, event_ts, NULL::VARCHAR AS bar_date,
       price AS close_price, provider AS data_source
FROM ({{poll_quotes}})
UNION ALL
SELECT age + 1, response_id, symbol, NULL, bar_key, close_price, 'alpha_vantage_historical'
FROM accepted_bars WHERE series_kind = 'TIME_SERIES_DAILY' AND age <= 7
