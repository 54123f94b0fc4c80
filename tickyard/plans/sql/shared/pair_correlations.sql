SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM ({{hourly_returns}}) a JOIN ({{hourly_returns}}) b ON a.bar_start = b.bar_start AND a.symbol < b.symbol
WHERE a.log_return IS NOT NULL AND b.log_return IS NOT NULL
GROUP BY a.symbol, b.symbol
