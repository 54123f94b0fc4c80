WITH calls AS (
    SELECT provider, fetched_at, http_status, body FROM quote_responses
    UNION ALL
    SELECT 'alpha_vantage', fetched_at, http_status, body FROM series_responses
),
requests AS (
    SELECT provider, date_trunc('minute', fetched_at) AS moment, {{json_object body}} AS doc,
           http_status = 429 OR {{json_number doc->'code'}} = 429 OR list_contains(json_keys(doc), 'Note') AS is_limited
    FROM calls
)
SELECT provider, moment::DATE AS call_date, count(*) AS calls, max(in_minute) AS peak_per_minute,
       count(*) FILTER (is_limited) AS limited_calls, count(DISTINCT moment) FILTER (is_limited) AS limited_minutes
FROM (SELECT *, count(*) OVER (PARTITION BY provider, moment) AS in_minute FROM requests)
GROUP BY ALL
