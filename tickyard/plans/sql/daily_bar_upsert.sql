WITH {{series}}
SELECT symbol, bar_key AS bar_date, open_price, high_price, low_price, close_price, volume, response_id, fetched_at
FROM accepted_bars WHERE series_kind = 'TIME_SERIES_DAILY'
QUALIFY row_number() OVER (PARTITION BY symbol, bar_key ORDER BY fetched_at DESC, response_id DESC) = 1
