SELECT raw_table, raw_id, file_path, symbol,
       row_number() OVER (PARTITION BY raw_table, file_path, symbol ORDER BY moment, raw_id) AS point_no,
       moment AS event_ts, {{to_double coalesce(close_price, current_price)}} AS price
FROM (SELECT *, {{to_timestamp event_ts}} AS moment FROM ({{raw_rows}}))
WHERE ends_with(file_path, '.parquet') AND moment IS NOT NULL
