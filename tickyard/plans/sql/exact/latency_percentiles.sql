WITH hops AS (
    SELECT loaded_at::DATE AS load_date,
           kafka_timestamp * 1000 - epoch_us(processed_at) AS publish,
           epoch_us(ingested_at) - kafka_timestamp * 1000 AS land,
           epoch_us(loaded_at) - epoch_us(ingested_at) AS load,
           epoch_us(loaded_at) - epoch_us(processed_at) AS total
    FROM stock_quotes
)
SELECT load_date, stage, count(*) AS row_count, count(*) FILTER (micros > 30e6) AS over_30s,
       max(micros) / 1e6 AS max_seconds, list(micros / 1e6 ORDER BY micros) AS latencies
FROM hops UNPIVOT (micros FOR stage IN (publish, land, load, total))
GROUP BY ALL
