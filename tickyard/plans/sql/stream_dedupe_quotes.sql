SELECT DISTINCT symbol, event_ts, price AS close_price, {{json_text doc->'source'}} AS data_source,
       {{json_text doc->'processed_at'}} AS processed_at
FROM ({{priced_messages 'stock-data'}})
