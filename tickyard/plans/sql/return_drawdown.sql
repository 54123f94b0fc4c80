SELECT *, min(drawdown) OVER (PARTITION BY symbol ORDER BY bar_start) AS max_drawdown
FROM (
    SELECT symbol, bar_start, bar_close, bar_close / first_value(bar_close) OVER so_far - 1 AS cumulative_return,
           max(bar_close) OVER so_far AS running_peak, bar_close / running_peak - 1 AS drawdown
    FROM ({{hourly_returns}})
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_start)
)
