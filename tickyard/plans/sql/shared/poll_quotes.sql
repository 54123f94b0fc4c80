SELECT *, date_trunc('second', fetched_at) AS event_ts, {{band price}} AS state
FROM ({{live_responses}}) LEFT JOIN alert_thresholds USING (symbol)
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY provider <> 'finnhub', response_id) = 1
