SELECT symbol, count(*) OVER symbols AS quote_count, count(nullif(state, 'NORMAL')) OVER symbols AS alert_count,
       event_ts, price AS current_price,
       {{two_decimals (price - open_price) / nullif(open_price, 0) * 100}} AS daily_change_pct
FROM ({{poll_quotes}})
WHERE length(symbol) <= 10
WINDOW symbols AS (PARTITION BY symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_ts DESC, poll_id DESC) = 1
