WITH files AS (
    SELECT file_name, arg_min(line_text, line_no) AS header, count(*) - 1 AS n_lines FROM export_lines GROUP BY ALL
),
named AS (
    SELECT *,
           string_split(replace(header, ' ', '_'), ',') AS names,
           (SELECT list(column_name ORDER BY column_no) FROM (${raw_columns})) AS declared
    FROM files
)
SELECT file_name,
       len(names)::int AS n_fields,
       len([name FOR name IN string_split(header, ',') IF contains(name, ' ')])::int AS n_renamed,
       array_to_string([name FOR name IN declared IF NOT list_contains(names, name)], ',') AS missing_columns,
       array_to_string([name FOR name IN names IF NOT list_contains(declared, name)], ',') AS unknown_columns,
       names = declared AS matches_schema,
       n_lines,
       (SELECT count(*) - 1 FROM export_lines l WHERE l.file_name = named.file_name AND line_text = header)
           AS n_repeated_headers
FROM named
