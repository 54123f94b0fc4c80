WITH bars AS (
    SELECT symbol, bar_start, bar_close, bar_close / lag(bar_close) OVER along AS growth,
           list(bar_close) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS earlier
    FROM ({{hourly_returns}}) WINDOW along AS (PARTITION BY symbol ORDER BY bar_start)
),
positions AS (
    SELECT *, list_avg(earlier[-fast_bars:]) AS fast, list_avg(earlier[-slow_bars:]) AS slow,
           coalesce(len(earlier) >= slow_bars AND fast - slow > 1e-9 * slow, false) AS invested
    FROM bars, unnest([3, 5, 10]) fasts(fast_bars), unnest([20, 35, 50]) slows(slow_bars)
),
valued AS (
    SELECT *, product(if(invested, growth, 1)) OVER along AS worth, invested AND NOT lag(invested) OVER along AS enters
    FROM positions WINDOW along AS (PARTITION BY symbol, fast_bars, slow_bars ORDER BY bar_start)
)
SELECT symbol, fast_bars, slow_bars, count(*) FILTER (invested) AS invested_bars, count(*) FILTER (enters) AS trades,
       arg_max(worth, bar_start) AS final_value, min(worth / peak) AS worst_peak_ratio,
       arg_max(bar_close, bar_start) / arg_min(bar_close, bar_start) AS hold_value
FROM (SELECT *, max(worth) OVER (PARTITION BY symbol, fast_bars, slow_bars ORDER BY bar_start) AS peak FROM valued)
GROUP BY ALL
