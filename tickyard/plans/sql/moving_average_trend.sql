WITH averages AS (
    SELECT symbol, bar_start, bar_close,
           CASE WHEN count(*) OVER fast = 5 THEN avg(bar_close) OVER fast END AS ma_5,
           CASE WHEN count(*) OVER slow = 20 THEN avg(bar_close) OVER slow END AS ma_20,
           ma_5 - ma_20 > 1e-9 * ma_20 AS uptrend
    FROM ({{hourly_returns}})
    WINDOW fast AS (PARTITION BY symbol ORDER BY bar_start ROWS 4 PRECEDING),
           slow AS (PARTITION BY symbol ORDER BY bar_start ROWS 19 PRECEDING)
)
SELECT *, CASE WHEN uptrend <> lag(uptrend) OVER (PARTITION BY symbol ORDER BY bar_start)
               THEN if(uptrend, 'up', 'down') END AS crossover
FROM averages
