round(CAST($value AS DECIMAL(38, 6)), 2)::DOUBLE
