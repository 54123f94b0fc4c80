WITH latest AS (
    SELECT symbol, event_ts, close_price AS current_price, max(high_price) OVER day AS day_high,
           min(low_price) OVER day AS day_low, count(*) OVER day AS data_points
    FROM ({{stock_data}}) WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND close_price IS NOT NULL
    WINDOW day AS (PARTITION BY symbol, event_ts::DATE)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, kafka_offset DESC, close_price DESC) = 1
),
recent AS (
    SELECT symbol, count(*) AS alerts, max(event_ts) AS last_alert_ts
    FROM stock_alerts WHERE event_ts >= TIMESTAMP '2025-01-09' GROUP BY ALL
)
SELECT latest.*, coalesce(alerts, 0) AS alert_count, last_alert_ts,
       if(high_limit IS NULL, 'NO_RULE', {{band current_price}}) AS band_state
FROM latest LEFT JOIN recent USING (symbol) LEFT JOIN alert_thresholds USING (symbol)
