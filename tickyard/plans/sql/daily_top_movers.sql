WITH moves AS (
    SELECT *, {{two_decimals (day_close - previous_close) / previous_close * 100}} AS change_pct,
           if(change_pct > 0, 'gainer', 'loser') AS side
    FROM ({{daily_closes}})
)
SELECT trade_date, side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(change_pct) DESC, symbol))::INTEGER AS mover_rank,
       symbol, previous_close, day_close, change_pct
FROM moves WHERE change_pct <> 0
QUALIFY mover_rank <= 10
