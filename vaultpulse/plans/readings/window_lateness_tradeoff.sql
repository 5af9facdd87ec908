WITH sized AS (
    SELECT *, unnest(['30m', '1h', '1d', '3d']) AS window_size, to_minutes(unnest([30, 60, 1440, 4320])) AS length
    FROM (${readings_with_clock})
),
judged AS (
    SELECT *, seen_until >= time_bucket(length, date, TIMESTAMP '1970-01-01') + length + to_hours(wait_hours) AS dropped
    FROM (SELECT *, unnest([0, 1, 6, 24, 72]) AS wait_hours FROM sized)
)
SELECT window_size,
       wait_hours,
       count(*) AS n_readings,
       count(*) FILTER (dropped) AS n_dropped,
       count(*) FILTER (dropped AND failure = 1) AS dropped_failures,
       n_dropped / n_readings AS dropped_share
FROM judged
GROUP BY window_size, wait_hours
