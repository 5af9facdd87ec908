SELECT window_start,
       vault_id,
       if(bool_or(in_time), 'updated', 'inserted') AS action,
       count(*) FILTER (in_time) AS published_events,
       avg(s194_temperature_celsius) FILTER (in_time) AS published_mean,
       count(*) AS n_events,
       avg(s194_temperature_celsius) AS mean_s194,
       stddev_samp(s194_temperature_celsius) AS stddev_s194
FROM (${readings_of_closed_days})
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY window_start, vault_id
HAVING n_events > published_events
