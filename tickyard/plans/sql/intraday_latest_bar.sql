WITH {{series}}
SELECT response_id, symbol, bar_key AS bar_time, open_price, high_price, low_price, close_price, volume,
       'alpha_vantage' AS data_source
FROM accepted_bars WHERE series_kind = 'TIME_SERIES_INTRADAY' AND age = 1
