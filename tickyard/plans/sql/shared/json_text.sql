CASE WHEN json_type($value) = 'VARCHAR' THEN json_extract_string($value, '$') END
