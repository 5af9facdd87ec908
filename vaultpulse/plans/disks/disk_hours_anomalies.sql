WITH points AS (
    SELECT serial_number, date, max(s9_power_on_hours)::double AS hours
    FROM (${utc_readings})
    WHERE date IS NOT NULL AND serial_number IS NOT NULL AND isfinite(s9_power_on_hours)
    GROUP BY ALL
),
steps AS (
    SELECT *,
           lag(date) OVER disk AS previous_ts,
           lag(hours) OVER disk AS previous_hours,
           (epoch_us(date) - epoch_us(previous_ts)) / 3.6e9 AS elapsed,
           hours - previous_hours AS gain
    FROM points
    WINDOW disk AS (PARTITION BY serial_number ORDER BY date)
)
SELECT serial_number,
       date,
       CASE WHEN gain < 0 THEN 'backwards'
            WHEN gain = 0 AND elapsed >= 12 THEN 'stuck'
            WHEN gain > elapsed + 2 THEN 'jump' END AS kind,
       hours,
       previous_ts,
       previous_hours
FROM steps
WHERE kind IS NOT NULL
