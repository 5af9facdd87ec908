WITH by_second AS (
    SELECT date_trunc('second', timezone('UTC', ingest_ts)) AS second_start,
           count(*) AS n,
           sum(coalesce(strlen(payload), 0)) AS n_bytes
    FROM topic_messages
    GROUP BY ALL
)
SELECT date_trunc('minute', second_start) AS minute_start,
       sum(n)::bigint AS n_messages,
       sum(n_bytes)::bigint AS n_bytes,
       sum(n) / 60 AS messages_per_s,
       max(n) AS peak_per_s,
       sum(sum(n)) OVER (ORDER BY minute_start RANGE INTERVAL 14 MINUTES PRECEDING) / 900 AS trailing_per_s
FROM by_second
GROUP BY minute_start
