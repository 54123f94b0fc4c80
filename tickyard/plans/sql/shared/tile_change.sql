if(start_price = 0, 0, (current_price - start_price) / start_price * 100) AS change_pct,
CASE WHEN change_pct > 0 THEN 'green' WHEN change_pct < 0 THEN 'red' ELSE 'gray' END AS color
