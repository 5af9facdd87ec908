WITH readings AS (SELECT * FROM (${post_ingest_stream}) WHERE status = 'ok'),
long_windows AS (${in_long_windows}),
short_windows AS (
    SELECT vault_id,
           unnest(['30m', '1h', '1d']) AS window_size,
           time_bucket(to_minutes(unnest([30, 60, 1440])), date) AS window_start
    FROM readings
),
results AS (
    SELECT 'query1_out' AS channel, window_size, vault_id, count(*) AS n
    FROM long_windows
    WHERE vault_id BETWEEN 1000 AND 1020
    GROUP BY window_size, window_start, vault_id
    UNION ALL
    SELECT 'query2_out', window_size, vault_id, count(*)
    FROM long_windows
    WHERE failure = 1
    GROUP BY window_size, window_start, vault_id
    QUALIFY row_number() OVER (PARTITION BY window_size, window_start ORDER BY count(*) DESC, vault_id) <= 10
    UNION ALL
    SELECT 'query3_out', window_size, vault_id, count(*)
    FROM short_windows
    WHERE vault_id BETWEEN 1090 AND 1120
    GROUP BY window_size, window_start, vault_id
)
SELECT channel, window_size, vault_id, count(*) AS n_rows, sum(n)::bigint AS n_events
FROM results
GROUP BY ALL
