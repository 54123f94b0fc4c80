WITH {{raw_cells}}
SELECT day::DATE AS load_date,
       (SELECT count(*) FROM checked_quotes WHERE folder_date = day AND is_good) AS quotes_loaded,
       (SELECT count(*) FROM checked_quotes WHERE folder_date = day AND NOT is_good) AS quotes_rejected,
       (SELECT count(*) FROM checked_alerts WHERE folder_date = day AND is_good) AS alerts_loaded,
       (SELECT count(*) FROM checked_alerts WHERE folder_date = day AND NOT is_good) AS alerts_rejected,
       true AS succeeded
FROM generate_series(DATE '2025-01-12', DATE '2025-01-24', INTERVAL 1 DAY) days(day)
