WITH lines AS (SELECT *, if(is_header, NULL, split_part(line_text, ',', 1)) AS time_text FROM (${split_export_lines})),
timed AS (SELECT file_name, line_no, ${parsed_time} AS ts FROM lines),
lags AS (
    SELECT *, (epoch_us(max(ts) OVER (PARTITION BY file_name ORDER BY line_no)) - epoch_us(ts)) / 1e6 AS lag_s
    FROM timed
)
SELECT file_name,
       count(ts) AS n_dated,
       count(*) - count(ts) - 1 AS n_undated,
       count(*) FILTER (lag_s > 0) AS n_out_of_order,
       coalesce(max(lag_s), 0) AS max_lag_s,
       min(ts) AS min_ts,
       max(ts) AS max_ts,
       n_out_of_order = 0 AS is_sorted
FROM lags
GROUP BY file_name
