WITH {{raw_cells}}
SELECT * EXCLUDE (file_path, flush_id, folder_date, is_good) FROM checked_alerts WHERE is_good
