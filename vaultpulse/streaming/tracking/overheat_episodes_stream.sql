WITH points AS (
    SELECT serial_number, date, max(s194_temperature_celsius) AS degrees
    FROM (${utc_readings})
    WHERE date IS NOT NULL AND serial_number IS NOT NULL AND s194_temperature_celsius IS NOT NULL
    GROUP BY ALL
),
linked AS (
    SELECT *, min(date) FILTER (degrees < 50) OVER (PARTITION BY serial_number ORDER BY date DESC) AS cooled_ts
    FROM points
)
SELECT serial_number,
       min(date) AS start_ts,
       max(date) AS end_ts,
       count(*) AS n_points,
       max(degrees) AS peak_s194,
       cooled_ts
FROM linked
WHERE degrees >= 50
GROUP BY serial_number, cooled_ts
