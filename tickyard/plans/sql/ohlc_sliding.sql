SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end, {{bar_values}}
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({{valid_quotes}})
)
GROUP BY symbol, window_start
