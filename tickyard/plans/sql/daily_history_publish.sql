WITH {{series}}
SELECT response_id, bar_key AS bar_date, symbol, open_price, high_price, low_price, close_price, volume,
       'alpha_vantage_historical' AS data_source, 'daily' AS data_type
FROM accepted_bars WHERE series_kind = 'TIME_SERIES_DAILY' AND age <= 7
