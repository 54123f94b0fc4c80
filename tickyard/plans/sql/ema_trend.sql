WITH histories AS (
    SELECT *, list(bar_close) OVER so_far AS closes,
           list(log_return * log_return) FILTER (log_return IS NOT NULL) OVER so_far AS squares
    FROM ({{hourly_returns}})
    WINDOW so_far AS (PARTITION BY symbol ORDER BY bar_start)
)
SELECT symbol, bar_start, bar_close,
       list_reduce(closes, lambda mean, price: 2 / 13 * price + (1 - 2 / 13) * mean) AS ema_12,
       list_reduce(closes, lambda mean, price: 2 / 27 * price + (1 - 2 / 27) * mean) AS ema_26,
       sqrt(list_reduce(squares, lambda mean, square: 0.94 * mean + 0.06 * square)) AS ewma_volatility
FROM histories
