WITH data_rows AS (SELECT * FROM (${trimmed_raw}) WHERE vault_id IS DISTINCT FROM 'vault_id'),
cells AS (SELECT *, cell AS time_text FROM data_rows UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
kinds AS (
    SELECT column_name,
           count(cell) AS n_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{1,18}')) AS n_integer,
           count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{1,18}\.[0-9]+')) AS n_decimal,
           count(${parsed_time}) AS n_time
    FROM (${raw_columns}) LEFT JOIN cells USING (column_name)
    GROUP BY column_name
)
SELECT * EXCLUDE (n_values),
       n_values - n_integer - n_decimal - n_time AS n_other,
       CASE n_values WHEN 0 THEN 'empty'
                     WHEN n_integer THEN 'bigint'
                     WHEN n_integer + n_decimal THEN 'double'
                     WHEN n_time THEN 'timestamp'
                     ELSE 'string' END AS inferred_type
FROM kinds
