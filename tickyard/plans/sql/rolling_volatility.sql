SELECT symbol, bar_start, log_return, count(log_return) OVER recent AS return_count,
       stddev_samp(log_return) OVER recent AS volatility
FROM ({{hourly_returns}})
WINDOW recent AS (PARTITION BY symbol ORDER BY bar_start ROWS 23 PRECEDING)
