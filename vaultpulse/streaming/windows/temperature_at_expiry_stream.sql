SELECT window_start, vault_id, closed_ts, ${temperature_measures}
FROM (${readings_of_closed_days})
WHERE in_time AND vault_id BETWEEN 1000 AND 1020
GROUP BY window_start, vault_id, closed_ts
