SELECT day::DATE AS trade_date FROM generate_series(DATE '2024-12-02', DATE '2025-01-15', INTERVAL 1 DAY) days(day)
WHERE isodow(day) <= 5 AND trade_date NOT IN (DATE '2024-12-25', DATE '2025-01-01')
