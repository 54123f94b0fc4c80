SELECT symbol, stddev_samp(log_return) AS volatility, avg(log_return) AS mean_return,
       min(bar_close / peak - 1) AS max_drawdown
FROM (SELECT *, max(bar_close) OVER (PARTITION BY symbol ORDER BY bar_start) AS peak FROM ({{hourly_returns}}))
GROUP BY symbol HAVING count(log_return) >= 20
