SELECT symbol, alert_type, current_price, threshold, event_ts,
       {{two_decimals (price - base) / nullif(base, 0) * 100}} AS threshold_deviation_pct
FROM (SELECT *, {{finite current_price}} AS price, {{finite threshold}} AS base FROM stock_alerts)
WHERE event_ts >= TIMESTAMP '2025-01-09'
ORDER BY event_ts DESC
