WITH bodies AS (SELECT *, {{json_object body}} AS doc FROM quote_responses),
judged AS (
    SELECT *,
           CASE provider WHEN 'finnhub' THEN {{json_number doc->'c'}} ELSE {{to_double doc->>'price'}} END AS found,
           CASE WHEN provider NOT IN ('finnhub', 'twelvedata') THEN 'unknown_provider'
                WHEN http_status IS NULL THEN 'no_response'
                WHEN http_status <> 200 THEN 'http_error'
                WHEN doc IS NULL THEN 'bad_body'
                WHEN found IS NULL THEN 'no_price'
                ELSE 'ok' END AS outcome,
           CASE WHEN outcome = 'ok' AND provider = 'finnhub' THEN doc END AS day
    FROM bodies
)
SELECT response_id, poll_id, provider, symbol, fetched_at, http_status, outcome,
       CASE WHEN outcome = 'ok' THEN found END AS price,
       {{json_number day->'o'}} AS open_price, {{json_number day->'h'}} AS high_price,
       {{json_number day->'l'}} AS low_price, {{json_whole day->'v'}} AS volume
FROM judged
