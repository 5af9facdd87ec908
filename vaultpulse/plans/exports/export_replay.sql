WITH lines AS (${split_export_lines}),
timed AS (SELECT *, ${parsed_time} AS event_ts FROM (SELECT *, fields[1] AS time_text FROM lines WHERE NOT is_header))
SELECT file_name,
       line_no,
       row_number() OVER in_file - 1 AS tuple_no,
       event_ts,
       (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER in_file)) / 1e6 / 86400 AS delay_s,
       replace(array_to_string(fields, ', '), '''', '') AS body
FROM timed
WHERE event_ts IS NOT NULL
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
