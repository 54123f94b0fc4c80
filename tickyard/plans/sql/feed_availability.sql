WITH quotes AS ({{valid_quotes}}),
days AS (
    SELECT day::DATE AS trade_date, day + INTERVAL 870 MINUTE AS opens, day + INTERVAL 21 HOUR AS closes
    FROM (SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY)) AS day FROM quotes)
    WHERE isodow(day) <= 5 AND trade_date NOT IN (DATE '2024-12-25', DATE '2025-01-01', DATE '2025-01-20')
),
moments AS (
    SELECT trade_date, unnest([opens, closes]) AS moment FROM days
    UNION ALL
    SELECT trade_date, event_ts FROM days JOIN quotes ON event_ts BETWEEN opens AND closes
),
silences AS (
    SELECT trade_date, epoch(moment - lag(moment) OVER (PARTITION BY trade_date ORDER BY moment)) AS seconds,
           if(seconds >= 300, seconds, 0) AS outage
    FROM moments
)
SELECT trade_date, count(*) FILTER (outage > 0) AS outages, sum(outage) AS outage_seconds,
       max(outage) AS longest_outage_seconds, 1 - outage_seconds / 23400 AS availability,
       availability >= 0.999 AS meets_target
FROM silences GROUP BY trade_date
