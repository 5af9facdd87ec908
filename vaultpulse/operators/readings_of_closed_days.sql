WITH dated AS (SELECT *, date::date::timestamp AS window_start FROM (${utc_readings}) WHERE date IS NOT NULL),
closes AS (
    SELECT window_start, (SELECT min(ingest_ts) FROM dated WHERE date >= d.window_start + INTERVAL 1 DAY) AS closed_ts
    FROM (SELECT DISTINCT window_start FROM dated) AS d
)
SELECT *, ingest_ts <= closed_ts AS in_time FROM dated JOIN closes USING (window_start) WHERE closed_ts IS NOT NULL
