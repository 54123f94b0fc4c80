WITH paired AS (
    SELECT symbol, log_return AS own, avg(log_return) OVER (PARTITION BY bar_start) AS market
    FROM ({{hourly_returns}}) WHERE log_return IS NOT NULL
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) ^ 2 END AS r_squared
FROM paired GROUP BY symbol HAVING count(*) >= 3
