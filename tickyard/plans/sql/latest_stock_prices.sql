SELECT symbol, event_ts, close_price AS current_price, open_price, high_price, low_price, volume,
       {{two_decimals (close_price - open_price) / nullif(open_price, 0) * 100}} AS daily_change_pct
FROM ({{stock_data}})
QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY event_ts DESC, kafka_offset DESC, kafka_partition DESC,
             close_price DESC, open_price DESC, high_price DESC, low_price DESC, volume DESC) = 1
