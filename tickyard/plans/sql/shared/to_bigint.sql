try_cast(regexp_extract(trim($value, ' '), '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)
