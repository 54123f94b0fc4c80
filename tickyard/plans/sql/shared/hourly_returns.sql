SELECT symbol, bar_start, bar_close,
       ln(bar_close / lag(bar_close) OVER (PARTITION BY symbol ORDER BY bar_start)) AS log_return
FROM (SELECT symbol, date_trunc('hour', event_ts) AS bar_start, {{bar_values}} FROM ({{valid_quotes}}) GROUP BY ALL)
