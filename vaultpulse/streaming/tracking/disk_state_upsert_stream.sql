SELECT serial_number,
       min(date) OVER disk AS first_ts,
       date AS last_ts,
       reading_id,
       model,
       vault_id,
       s9_power_on_hours,
       s194_temperature_celsius,
       count(*) OVER disk AS n_readings,
       min(date) FILTER (failure = 1) OVER disk AS failed_ts
FROM (${utc_readings})
WHERE date IS NOT NULL AND serial_number IS NOT NULL
WINDOW disk AS (PARTITION BY serial_number)
QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY date DESC, ingest_ts DESC, reading_id DESC) = 1
