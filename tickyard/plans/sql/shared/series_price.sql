CASE WHEN json_type($value) = 'VARCHAR' THEN {{to_double $value->>'$'}} END
