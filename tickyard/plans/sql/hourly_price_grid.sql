WITH bars AS ({{hourly_returns}}),
grid AS (
    SELECT symbol, unnest(generate_series(TIMESTAMP '2024-12-02', TIMESTAMP '2025-01-15 23:00:00', INTERVAL 1 HOUR)) AS grid_hour
    FROM (SELECT DISTINCT symbol FROM bars)
)
SELECT grid.symbol, grid_hour, bar_close AS price, bar_start AS price_hour, bar_start < grid_hour AS carried
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND grid_hour >= bar_start
