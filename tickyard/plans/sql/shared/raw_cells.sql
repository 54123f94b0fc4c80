cells AS (
    SELECT 'raw_quotes' AS raw_table, raw_id, column_name, raw_value
    FROM raw_quotes UNPIVOT (raw_value FOR column_name IN (
        symbol, event_ts, bar_date, open_price, high_price, low_price, close_price, volume, processed_at,
        data_source, kafka_topic, ingested_at, data_type))
    UNION ALL
    SELECT 'raw_alerts', raw_id, column_name, raw_value
    FROM raw_alerts UNPIVOT (raw_value FOR column_name IN (
        symbol, alert_type, current_price, threshold, event_ts, kafka_topic, ingested_at, data_type))
),
faults AS (
    SELECT raw_table, raw_id, column_name,
           CASE WHEN column_name = 'symbol' THEN if(length(raw_value) > 10, 'too_long', NULL)
                WHEN column_name IN ('alert_type', 'data_type') THEN if(length(raw_value) > 20, 'too_long', NULL)
                WHEN column_name IN ('data_source', 'kafka_topic') THEN if(length(raw_value) > 50, 'too_long', NULL)
                WHEN column_name = 'volume' THEN if({{to_bigint raw_value}} IS NULL, 'bad_integer', NULL)
                WHEN column_name = 'bar_date' THEN if({{to_date raw_value}} IS NULL, 'bad_date', NULL)
                WHEN column_name IN ('event_ts', 'processed_at', 'ingested_at')
                     THEN if({{to_timestamp raw_value}} IS NULL, 'bad_timestamp', NULL)
                ELSE if({{to_double raw_value}} IS NULL, 'bad_number', NULL) END AS reason,
           raw_value
    FROM cells WHERE reason IS NOT NULL
),
checked_quotes AS (
    SELECT * REPLACE ({{to_timestamp event_ts}} AS event_ts, {{to_date bar_date}} AS bar_date,
                      {{to_double open_price}} AS open_price, {{to_double high_price}} AS high_price,
                      {{to_double low_price}} AS low_price, {{to_double close_price}} AS close_price,
                      {{to_bigint volume}} AS volume, {{to_timestamp processed_at}} AS processed_at,
                      {{to_timestamp ingested_at}} AS ingested_at),
           raw_id NOT IN (SELECT raw_id FROM faults WHERE raw_table = 'raw_quotes') AS is_good
    FROM raw_quotes
),
checked_alerts AS (
    SELECT * REPLACE ({{to_double current_price}} AS current_price, {{to_double threshold}} AS threshold,
                      {{to_timestamp event_ts}} AS event_ts, {{to_timestamp ingested_at}} AS ingested_at),
           raw_id NOT IN (SELECT raw_id FROM faults WHERE raw_table = 'raw_alerts') AS is_good
    FROM raw_alerts
)
