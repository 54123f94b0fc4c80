SELECT symbol, date_trunc('hour', event_ts) AS bar_start, {{bar_values}} FROM ({{valid_quotes}}) GROUP BY ALL
