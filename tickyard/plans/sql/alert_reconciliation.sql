WITH sides AS (
    SELECT symbol, event_ts::DATE AS alert_date, {{band close_price}} || '_PRICE' AS alert_type,
           kafka_topic, kafka_partition, kafka_offset, false AS is_stored
    FROM stock_quotes JOIN alert_thresholds USING (symbol) WHERE isfinite(close_price)
    UNION
    SELECT symbol, event_ts::DATE, alert_type, kafka_topic, kafka_partition, kafka_offset, true FROM stock_alerts
)
SELECT symbol, alert_date, alert_type, count(*) FILTER (NOT is_stored) AS expected_alerts,
       count(*) FILTER (is_stored) AS stored_alerts, stored_alerts - expected_alerts AS difference
FROM sides WHERE symbol IS NOT NULL AND alert_date IS NOT NULL AND alert_type IN ('HIGH_PRICE', 'LOW_PRICE')
GROUP BY symbol, alert_date, alert_type
