WITH prices AS (
    SELECT *, {{finite open_price}} AS o, {{finite high_price}} AS h, {{finite low_price}} AS l, {{finite close_price}} AS c
    FROM stock_quotes
),
counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (symbol IS NULL OR symbol = '') AS missing_symbol,
           count(*) FILTER (event_ts IS NULL AND bar_date IS NULL) AS missing_time,
           count(*) FILTER (c IS NULL) AS missing_close,
           count(*) FILTER (o <= 0 OR h <= 0 OR l <= 0 OR c <= 0) AS nonpositive_price,
           count(*) FILTER (l > h) AS low_above_high,
           count(*) FILTER (c < l OR c > h) AS close_outside_range,
           count(*) FILTER (volume < 0) AS negative_volume,
           count(*) - count(DISTINCT (kafka_topic, kafka_partition, kafka_offset)) AS repeated_message
    FROM prices
)
SELECT rule_name, failed_rows, total_rows, failed_rows / nullif(total_rows, 0) AS failure_rate
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE total_rows)))
