WITH points AS (
    SELECT raw_table, file_path, symbol, raw_id, {{to_timestamp event_ts}} AS moment,
           {{to_double coalesce(close_price, current_price)}} AS price
    FROM ({{raw_rows}}) WHERE ends_with(file_path, '.parquet')
)
SELECT *, {{tile_change}}
FROM (
    SELECT raw_table, file_path, symbol, count(*) AS points,
           first(price ORDER BY moment, raw_id) AS start_price, last(price ORDER BY moment, raw_id) AS current_price
    FROM points WHERE moment IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
