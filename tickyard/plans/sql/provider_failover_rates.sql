WITH polls AS (
    SELECT date_trunc('hour', min(fetched_at)) AS poll_hour, min(provider) FILTER (outcome = 'ok') AS served_by,
           bool_or(http_status = 429) AS limited
    FROM ({{live_responses}}) GROUP BY poll_id
)
SELECT poll_hour, count(*) AS polls, count(*) FILTER (served_by = 'finnhub') AS primary_polls,
       count(*) FILTER (served_by = 'twelvedata') AS fallback_polls,
       count(*) FILTER (served_by IS NULL) AS failed_polls, count(*) FILTER (limited) AS rate_limited_polls,
       count(served_by) / count(*) AS availability
FROM polls GROUP BY ALL
