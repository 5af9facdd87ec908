SELECT date::date::timestamp AS window_start, vault_id, ${temperature_measures}
FROM (${utc_readings})
WHERE vault_id BETWEEN 1000 AND 1020
    AND ingest_ts < date::date + INTERVAL 3 DAY
    AND date <= ingest_ts + INTERVAL 1 DAY
GROUP BY window_start, vault_id
