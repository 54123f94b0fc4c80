symbol, event_ts::DATE AS trade_date, min(open_price) AS day_open, max(high_price) AS day_high,
min(low_price) AS day_low, max(close_price) AS day_close, sum(volume)::BIGINT AS total_volume, count(*) AS data_points
