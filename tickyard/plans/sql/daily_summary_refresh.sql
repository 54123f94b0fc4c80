SELECT {{day_values}},
       CASE WHEN bool_and(loaded_at < TIMESTAMP '2025-01-08') THEN 'unchanged'
            WHEN bool_and(loaded_at >= TIMESTAMP '2025-01-08') THEN 'inserted'
            ELSE 'updated' END AS refresh_action
FROM ({{stock_data}}) GROUP BY ALL
