CASE WHEN {{json_number $value}} % 1 = 0 THEN try_cast($value AS BIGINT) END
