SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_ts) AS bar_start, {{bar_values}}
FROM ({{valid_quotes}}) GROUP BY ALL
