SELECT * EXCLUDE (poll_id, fetched_at, http_status) FROM ({{live_responses}})
