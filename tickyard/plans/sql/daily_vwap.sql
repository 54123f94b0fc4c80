SELECT symbol, event_ts::DATE AS trade_date, count(*) AS quote_count, avg(close_price) AS mean_price,
       (sum(volume) FILTER (volume > 0))::BIGINT AS total_volume,
       sum(close_price * volume) FILTER (volume > 0) AS turnover, turnover / total_volume AS vwap
FROM ({{valid_quotes}}) GROUP BY symbol, trade_date
