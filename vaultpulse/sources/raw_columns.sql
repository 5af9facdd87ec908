SELECT column_name, (row_number() OVER ())::int AS column_no FROM (DESCRIBE smart_raw)
