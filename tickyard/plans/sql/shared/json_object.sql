CASE WHEN try(json_type($value)) = 'OBJECT' THEN try_cast($value AS JSON) END
