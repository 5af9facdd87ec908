SELECT date::date::timestamp AS window_start, vault_id, ${temperature_measures}
FROM (${utc_readings})
WHERE date IS NOT NULL AND vault_id BETWEEN 1000 AND 1020
GROUP BY window_start, vault_id
