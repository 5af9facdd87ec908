SELECT date,
       count(*) AS n_readings,
       (epoch_us(date) - epoch_us(lag(date) OVER (ORDER BY date))) / 1e6 AS gap_s,
       gap_s / 86400 AS replay_delay_s
FROM (${utc_readings})
WHERE date IS NOT NULL
GROUP BY date
