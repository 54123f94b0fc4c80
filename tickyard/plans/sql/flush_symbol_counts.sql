SELECT flush_id, symbol, count(*) FILTER (raw_table = 'raw_quotes') AS quote_rows,
       count(*) FILTER (raw_table = 'raw_alerts') AS alert_rows,
       (sum(count(*)) OVER (PARTITION BY flush_id))::BIGINT AS flush_rows
FROM ({{raw_rows}}) GROUP BY flush_id, symbol
