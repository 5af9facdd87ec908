WITH readings AS (SELECT * FROM (${valid_raw}) WHERE vault_id BETWEEN 1000 AND 1020)
SELECT window_size, window_start, vault_id, ${temperature_measures}
FROM (${in_long_windows})
GROUP BY ALL
