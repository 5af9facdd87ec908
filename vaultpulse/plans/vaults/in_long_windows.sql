SELECT '1d' AS window_size, date::date::timestamp AS window_start, * FROM readings
UNION ALL
SELECT '3d', time_bucket(INTERVAL 3 DAYS, date, TIMESTAMP '1970-01-01'), * FROM readings
UNION ALL
SELECT 'global', NULL, * FROM readings
