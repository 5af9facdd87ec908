SELECT date::date AS event_day,
       vault_id,
       count(*) AS n_events,
       count(DISTINCT serial_number) AS n_disks,
       count(*) FILTER (failure = 1) AS failures,
       count(DISTINCT serial_number) FILTER (failure = 1) AS failed_disks,
       if(failures > 0, row_number() OVER (PARTITION BY event_day ORDER BY failures DESC, vault_id), NULL)::int
           AS failure_rank,
       avg(s194_temperature_celsius) AS mean_s194,
       stddev_samp(s194_temperature_celsius) AS stddev_s194,
       max(s194_temperature_celsius) AS max_s194,
       min(s9_power_on_hours::double) FILTER (isfinite(s9_power_on_hours)) AS min_s9,
       max(s9_power_on_hours::double) FILTER (isfinite(s9_power_on_hours)) AS max_s9
FROM (${utc_readings})
WHERE date IS NOT NULL AND vault_id IS NOT NULL
GROUP BY event_day, vault_id
