WITH readings AS (SELECT * FROM (${utc_readings}) WHERE date IS NOT NULL)
SELECT reading_id,
       serial_number,
       date,
       vault_id,
       count(s194_temperature_celsius) OVER disk AS disk_n,
       avg(s194_temperature_celsius) OVER disk AS disk_mean_s194,
       max(s194_temperature_celsius) OVER disk AS disk_max_s194,
       if(vault_id IS NULL, 0, count(s194_temperature_celsius) OVER vault) AS vault_n,
       if(vault_id IS NULL, NULL, avg(s194_temperature_celsius) OVER vault) AS vault_mean_s194
FROM readings
WINDOW disk AS (
           PARTITION BY serial_number
           ORDER BY date RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       ),
       vault AS (
           PARTITION BY vault_id
           ORDER BY date RANGE BETWEEN INTERVAL 72 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
       )
QUALIFY failure = 1 AND serial_number IS NOT NULL
