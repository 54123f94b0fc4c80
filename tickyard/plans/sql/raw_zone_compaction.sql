-- files_after is 1 as long as a day fits in one file.
SELECT raw_table, folder_date, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count,
       count(DISTINCT (file_path, flush_id)) AS files_before, min(raw_id) AS first_raw_id, max(raw_id) AS last_raw_id,
       1::BIGINT AS files_after
FROM ({{raw_rows}}) GROUP BY raw_table, folder_date
