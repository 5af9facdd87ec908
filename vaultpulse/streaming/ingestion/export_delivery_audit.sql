WITH lines AS (${split_export_lines}),
headers AS (
    SELECT file_name,
           list_select(fields, [1, 2, 3, 4, 5, 13, 26]) IS NOT DISTINCT FROM [
               'date', 'serial_number', 'model', 'failure', 'vault_id', 's9_power_on_hours', 's194_temperature_celsius'
           ] AS in_place
    FROM lines
    WHERE is_header
),
listener_posts AS (SELECT line_no || ' ' || file_name AS post_id, body FROM (${export_replay}))
SELECT file_name,
       if(status = 'ok', if(in_place, 'delivered', 'misread'), coalesce(status, 'unsent')) AS fate,
       min(line_no) AS first_line_no,
       count(*) AS n_lines,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM lines
JOIN headers USING (file_name)
LEFT JOIN (${post_ingest_stream}) ON post_id = line_no || ' ' || file_name
WHERE NOT is_header
GROUP BY file_name, fate
