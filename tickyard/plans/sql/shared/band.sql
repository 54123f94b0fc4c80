CASE WHEN NOT isnan(high_limit) AND $value > high_limit THEN 'HIGH'
     WHEN NOT isnan(low_limit) AND $value < low_limit THEN 'LOW'
     ELSE 'NORMAL' END
