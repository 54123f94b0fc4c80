WITH {{raw_cells}}
SELECT target, symbol, event_ts::DATE AS trade_date, count(*) AS loaded_rows,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM (SELECT 'quotes' AS target, symbol, event_ts FROM checked_quotes WHERE is_good
      UNION ALL SELECT 'alerts', symbol, event_ts FROM checked_alerts WHERE is_good)
GROUP BY ALL
