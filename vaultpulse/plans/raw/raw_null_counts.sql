WITH cells AS (SELECT * FROM smart_raw UNPIVOT INCLUDE NULLS (cell FOR in_column IN (COLUMNS(*))))
SELECT column_name,
       column_no,
       count(in_column) AS n_rows,
       count(in_column) - count(cell) AS n_null,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank,
       (n_null + n_blank) / nullif(n_rows, 0) AS missing_share
FROM (${raw_columns}) LEFT JOIN cells ON column_name = in_column
GROUP BY column_name, column_no
