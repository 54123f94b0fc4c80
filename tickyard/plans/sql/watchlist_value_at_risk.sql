SELECT watchlist_id, day_count, -list_max(worst) AS value_at_risk, -list_avg(worst) AS expected_shortfall
FROM (
    SELECT watchlist_id, count(*) AS day_count, list(daily_return ORDER BY daily_return)[:(count(*) + 19) // 20] AS worst
    FROM ({{watchlist_returns}}) GROUP BY watchlist_id HAVING count(*) >= 20
)
