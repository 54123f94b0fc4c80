WITH {{series}},
changes AS (
    SELECT * FROM accepted_bars WHERE series_kind = 'TIME_SERIES_DAILY'
    QUALIFY (open_price, high_price, low_price, close_price, volume) IS DISTINCT FROM
            lag((open_price, high_price, low_price, close_price, volume))
                OVER (PARTITION BY symbol, bar_key ORDER BY fetched_at, response_id)
)
SELECT symbol, bar_key AS bar_date, row_number() OVER fetches AS version,
       open_price, high_price, low_price, close_price, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER fetches AS valid_to
FROM changes
WINDOW fetches AS (PARTITION BY symbol, bar_key ORDER BY fetched_at, response_id)
