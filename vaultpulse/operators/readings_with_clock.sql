WITH dated AS (SELECT * FROM (${utc_readings}) WHERE date IS NOT NULL),
clock AS (
    SELECT ingest_ts,
           max(max(date)) OVER (ORDER BY ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_until
    FROM dated
    GROUP BY ingest_ts
)
SELECT * FROM dated JOIN clock USING (ingest_ts)
