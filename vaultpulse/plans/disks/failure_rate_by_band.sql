WITH disk_days AS (
    SELECT max(s9_power_on_hours::double) FILTER (s9_power_on_hours BETWEEN 0 AND 1000000) AS hours,
           floor(hours / 8760)::int AS age_years,
           5 * floor(max(s194_temperature_celsius) / 5)::bigint AS temp_band,
           bool_or(failure = 1) AS failed
    FROM (${utc_readings})
    WHERE date IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY serial_number, date::date
)
SELECT age_years,
       temp_band,
       count(*) AS disk_days,
       count(*) FILTER (failed) AS failed_days,
       100 * 365 * failed_days / count(*) AS annual_failure_pct
FROM disk_days
GROUP BY age_years, temp_band
