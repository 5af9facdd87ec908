WITH timed AS (SELECT *, epoch_us(ingest_ts) AS arrival FROM topic_messages),
cut AS (
    SELECT *,
           max(offset_no) FILTER (2 * arrival <= (SELECT min(arrival) + max(arrival) FROM timed))
               OVER (PARTITION BY partition_no) AS paused_at
    FROM timed
),
offered AS (
    SELECT 'paused' AS group_id, *, coalesce(offset_no <= paused_at, false) AS consumed FROM cut
    UNION ALL
    SELECT 'live', *, true FROM cut
)
SELECT group_id,
       partition_no,
       count(*) FILTER (consumed) AS n_consumed,
       max(offset_no) FILTER (consumed) AS committed_offset,
       max(offset_no) AS end_offset,
       count(*) FILTER (NOT consumed) AS lag_messages,
       coalesce((max(arrival) - min(arrival) FILTER (NOT consumed)) / 1e6, 0) AS lag_s
FROM offered
GROUP BY group_id, partition_no
