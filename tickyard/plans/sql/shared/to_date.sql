try_cast(regexp_extract(trim($value, ' '), '^\d{4}-\d\d-\d\d$') AS DATE)
