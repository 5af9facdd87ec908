WITH both_tables AS (
    SELECT true AS archived, vault_id, date::timestamp AS date, s194_temperature_celsius FROM smart_archive
    UNION ALL
    SELECT false, vault_id, date, s194_temperature_celsius FROM (${utc_readings})
)
SELECT vault_id,
       count(*) FILTER (archived) AS n_archive,
       count(*) FILTER (NOT archived) AS n_stream,
       count(*) AS n_events,
       min(date) AS first_ts,
       avg(s194_temperature_celsius) AS mean_s194,
       stddev_samp(s194_temperature_celsius) AS stddev_s194
FROM both_tables
WHERE date IS NOT NULL AND vault_id BETWEEN 1000 AND 1020
GROUP BY vault_id
