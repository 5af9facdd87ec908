WITH timed AS (SELECT *, epoch_us(ingest_ts) AS arrival FROM topic_messages),
started AS (
    SELECT *,
           max(offset_no) FILTER (2 * arrival <= (SELECT min(arrival) + max(arrival) FROM timed))
               OVER (PARTITION BY partition_no) AS start_offset
    FROM timed
)
SELECT partition_no,
       start_offset,
       count(*) FILTER (offset_no <= start_offset) AS n_skipped,
       count(*) - n_skipped AS n_consumed,
       max(offset_no) AS committed_offset
FROM started
GROUP BY partition_no, start_offset
