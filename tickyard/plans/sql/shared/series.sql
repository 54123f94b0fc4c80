bodies AS (
    SELECT *, {{json_object body}} AS doc,
           CASE series_kind WHEN 'TIME_SERIES_DAILY' THEN doc->'$."Time Series (Daily)"'
                            ELSE doc->'$."Time Series (1min)"' END AS series
    FROM series_responses WHERE series_kind IN ('TIME_SERIES_DAILY', 'TIME_SERIES_INTRADAY')
),
bars AS (
    SELECT response_id, entry.key AS bar_key,
           row_number() OVER (PARTITION BY response_id ORDER BY entry.key DESC) AS age,
           {{series_price entry.value->'$."1. open"'}} AS open_price,
           {{series_price entry.value->'$."2. high"'}} AS high_price,
           {{series_price entry.value->'$."3. low"'}} AS low_price,
           {{series_price entry.value->'$."4. close"'}} AS close_price,
           try_cast(regexp_extract({{json_text entry.value->'$."5. volume"'}}, '^ *[+-]?\d+ *$') AS BIGINT) AS volume
    FROM bodies, json_each(CASE WHEN json_type(series) = 'OBJECT' THEN series END) entry
),
checks AS (
    SELECT response_id, count(*) AS bar_count, max(bar_key) AS newest_key,
           bool_or((age = 1 OR series_kind = 'TIME_SERIES_DAILY')
                   AND (open_price IS NULL OR high_price IS NULL OR low_price IS NULL
                        OR close_price IS NULL OR volume IS NULL)) AS has_bad_bar
    FROM bars JOIN bodies USING (response_id) GROUP BY ALL
),
outcomes AS (
    SELECT response_id, series_kind, symbol, fetched_at, bar_count, newest_key,
           CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
                WHEN doc IS NULL THEN 'bad_body'
                WHEN list_contains(json_keys(doc), 'Error Message') THEN 'error'
                WHEN list_contains(json_keys(doc), 'Note') THEN 'rate_limited'
                WHEN bar_count IS NULL THEN 'empty'
                WHEN has_bad_bar THEN 'bad_bar'
                ELSE 'accepted' END AS outcome
    FROM bodies LEFT JOIN checks USING (response_id)
),
accepted_bars AS (SELECT * FROM outcomes JOIN bars USING (response_id) WHERE outcome = 'accepted')
