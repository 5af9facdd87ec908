SELECT vault_id,
       model,
       count(*) AS n_events,
       count(*) FILTER (s194_temperature_celsius IS NULL) AS n_missing,
       n_missing / n_events AS missing_share,
       count(DISTINCT serial_number) AS n_disks,
       n_disks - count(DISTINCT serial_number) FILTER (s194_temperature_celsius IS NOT NULL) AS n_blind_disks,
       avg(s194_temperature_celsius) AS mean_s194
FROM disk_readings
WHERE vault_id IS NOT NULL AND model IS NOT NULL
GROUP BY vault_id, model
