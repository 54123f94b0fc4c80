WITH {{series}}
SELECT response_id, series_kind, symbol, outcome,
       CASE WHEN outcome IN ('accepted', 'bad_bar') THEN bar_count END AS bar_count,
       CASE WHEN outcome IN ('accepted', 'bad_bar') THEN newest_key END AS newest_key
FROM outcomes
