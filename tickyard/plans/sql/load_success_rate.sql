WITH {{raw_cells}}
SELECT raw_table, folder_date, data_source, count(*) AS total_rows, count(*) FILTER (is_good) AS good_rows,
       count(*) FILTER (NOT is_good) AS bad_rows, avg(is_good::INTEGER) AS success_rate
FROM (SELECT 'raw_quotes' AS raw_table, folder_date, data_source, is_good FROM checked_quotes
      UNION ALL SELECT 'raw_alerts', folder_date, NULL, is_good FROM checked_alerts)
GROUP BY ALL
