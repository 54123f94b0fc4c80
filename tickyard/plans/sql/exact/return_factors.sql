SELECT symbol, bar_start, log_return FROM ({{hourly_returns}}) WHERE log_return IS NOT NULL
WINDOW symbols AS (PARTITION BY symbol)
QUALIFY count(*) OVER symbols >= 20 AND min(log_return) OVER symbols < max(log_return) OVER symbols
