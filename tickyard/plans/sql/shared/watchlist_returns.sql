SELECT watchlist_id, trade_date, count(*) AS priced_members, avg(day_close / previous_close - 1) AS daily_return
FROM ({{watchlist_members}}) JOIN ({{daily_closes}}) USING (symbol)
WHERE previous_close IS NOT NULL
GROUP BY ALL
