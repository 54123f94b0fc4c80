CASE WHEN json_type($value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast($value AS DOUBLE) END
