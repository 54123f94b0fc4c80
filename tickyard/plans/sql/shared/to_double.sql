CASE WHEN regexp_full_match(trim($value, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast($value AS DOUBLE))
     THEN try_cast($value AS DOUBLE) END
