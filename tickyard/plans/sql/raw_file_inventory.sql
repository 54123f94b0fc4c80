SELECT file_path, CASE WHEN len(string_split(file_path, '/')) > 2 THEN string_split(file_path, '/')[2] END AS folder,
       min(folder_date) AS folder_date, count(DISTINCT flush_id) AS versions, count(*) AS row_count,
       count(DISTINCT symbol) AS symbol_count
FROM ({{raw_rows}}) WHERE ends_with(file_path, '.parquet') GROUP BY file_path
