WITH quotes AS ({{valid_quotes}}),
expected AS (
    SELECT *, unnest(range(14, 21)) AS clock_hour
    FROM (SELECT DISTINCT symbol, unnest((SELECT list(trade_date) FROM ({{trading_days}}))) AS trade_date
          FROM (SELECT DISTINCT symbol FROM quotes))
),
quoted AS (SELECT DISTINCT symbol, event_ts::DATE AS trade_date, hour(event_ts) AS clock_hour, true AS seen FROM quotes)
SELECT symbol, trade_date, count(seen) AS covered_hours,
       coalesce(string_agg(clock_hour, ',' ORDER BY clock_hour) FILTER (seen IS NULL), '') AS missing_hours,
       count(seen) / 7 AS completeness
FROM expected LEFT JOIN quoted USING (symbol, trade_date, clock_hour) GROUP BY ALL
