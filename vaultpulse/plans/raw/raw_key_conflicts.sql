WITH keyed AS (
    SELECT (${parsed_time})::date AS event_day, serial_number AS disk, * EXCLUDE (time_text)
    FROM (SELECT *, date AS time_text FROM (${trimmed_raw}))
    WHERE event_day IS NOT NULL AND disk IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY event_day, disk) > 1
),
versions AS (
    SELECT event_day, disk, sum(copies)::bigint AS n_rows, count(*) AS n_versions
    FROM (SELECT *, count(*) AS copies FROM keyed GROUP BY ALL)
    GROUP BY ALL
),
differing AS (
    SELECT event_day, disk, column_name, column_no
    FROM (SELECT * FROM keyed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (event_day, disk)))))
    JOIN (${raw_columns}) USING (column_name)
    GROUP BY ALL
    HAVING count(DISTINCT coalesce(cell, '')) > 1
)
SELECT event_day,
       disk AS serial_number,
       n_rows,
       n_versions,
       coalesce(string_agg(column_name, ',' ORDER BY column_no), '') AS differing_columns
FROM versions LEFT JOIN differing USING (event_day, disk)
GROUP BY ALL
