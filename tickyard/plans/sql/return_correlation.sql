SELECT * FROM ({{pair_correlations}}) WHERE shared_hours >= 3
