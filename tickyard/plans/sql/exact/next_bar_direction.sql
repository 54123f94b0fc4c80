SELECT symbol, bar_start, lead(bar_close) OVER (PARTITION BY symbol ORDER BY bar_start) > bar_close AS went_up
FROM ({{hourly_returns}})
QUALIFY bar_start >= TIMESTAMP '2025-01-06' AND log_return IS NOT NULL AND went_up IS NOT NULL
