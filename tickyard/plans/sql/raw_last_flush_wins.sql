SELECT raw_id, file_path, flush_id, symbol, event_ts, close_price,
       rank() OVER (PARTITION BY file_path ORDER BY flush_id) - 1 AS replaced_rows
FROM raw_quotes
QUALIFY flush_id = max(flush_id) OVER (PARTITION BY file_path)
