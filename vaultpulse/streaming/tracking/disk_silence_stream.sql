WITH points AS (
    SELECT serial_number, date, max(vault_id) AS vault_id, count(*) FILTER (failure = 1) AS failures
    FROM (${utc_readings})
    WHERE date IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY serial_number, date
)
SELECT serial_number,
       date AS silent_from,
       lead(date) OVER disk AS resumed_ts,
       (epoch_us(coalesce(resumed_ts, max(date) OVER ())) - epoch_us(date)) / 1e6 AS silent_s,
       vault_id
FROM points
WINDOW disk AS (PARTITION BY serial_number ORDER BY date)
QUALIFY silent_s > 172800 AND sum(failures) OVER disk = 0
