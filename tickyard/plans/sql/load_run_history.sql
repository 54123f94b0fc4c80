WITH waits AS (
    SELECT table_name, time_bucket(INTERVAL 10 MINUTE, loaded_at) AS run_start,
           (epoch_us(loaded_at) - epoch_us(ingested_at)) / 1e6 AS seconds,
           ingested_at < run_start - INTERVAL 20 MINUTE AS is_overdue
    FROM (SELECT 'stock_quotes' AS table_name, ingested_at, loaded_at FROM stock_quotes
          UNION ALL SELECT 'stock_alerts', ingested_at, loaded_at FROM stock_alerts)
),
turns AS (
    SELECT table_name, run_start, count(*) AS loaded_rows, count(*) FILTER (is_overdue) AS overdue_rows,
           max(seconds) AS longest_wait_seconds
    FROM waits GROUP BY table_name, run_start
    UNION ALL
    SELECT table_name, TIMESTAMP '2025-01-16' AS as_of, 0, 0, NULL FROM waits GROUP BY 1 HAVING max(run_start) < as_of
)
SELECT *, epoch(run_start) - epoch(lag(run_start) OVER (PARTITION BY table_name ORDER BY run_start)) AS idle_seconds
FROM turns
