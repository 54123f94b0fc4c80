CASE WHEN regexp_full_match(trim($value, ' '), '\d{1,10}(\.0)?')
     THEN make_timestamp(try_cast($value AS BIGINT) * 1000000)
     WHEN regexp_full_match(trim($value, ' '), '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
     THEN try_cast(trim($value, ' ') AS TIMESTAMP) END
