WITH marked AS (
    SELECT *, {{finite current_price}} AS price,
           event_ts > lag(event_ts) OVER (PARTITION BY symbol, alert_type ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM stock_alerts WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND alert_type IN ('HIGH_PRICE', 'LOW_PRICE')
)
SELECT symbol, alert_type, min(event_ts) AS episode_start, max(event_ts) AS episode_end, count(*) AS alert_count,
       if(alert_type = 'HIGH_PRICE', max(price), min(price)) AS extreme_price
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol, alert_type ORDER BY event_ts) AS episode FROM marked)
GROUP BY symbol, alert_type, episode
