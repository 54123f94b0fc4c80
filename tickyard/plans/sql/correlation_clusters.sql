WITH RECURSIVE pairs AS (SELECT * FROM ({{pair_correlations}}) WHERE shared_hours >= 20 AND correlation >= 0.5),
links AS (SELECT symbol_a AS source, symbol_b AS target FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reached AS (
    SELECT DISTINCT symbol, symbol AS other FROM ({{valid_quotes}})
    UNION
    SELECT symbol, target FROM reached JOIN links ON other = source
)
SELECT symbol, min(other) AS cluster_symbol, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE source = symbol) AS link_count
FROM reached GROUP BY symbol
