WITH examples AS (
    SELECT symbol, bar_start::DATE AS trade_date, sqrt(sum(log_return ^ 2)) AS realized
    FROM ({{hourly_returns}}) GROUP BY ALL HAVING count(log_return) >= 2
)
SELECT *, (SELECT median(realized) FROM examples WHERE trade_date < DATE '2025-01-06') AS earlier_median
FROM examples WHERE trade_date >= DATE '2025-01-06'
