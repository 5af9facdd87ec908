min(date) AS first_ts,
count(*) AS n_events,
avg(s194_temperature_celsius) AS mean_s194,
stddev_samp(s194_temperature_celsius) AS stddev_s194
