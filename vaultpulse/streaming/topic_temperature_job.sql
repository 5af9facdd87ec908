SELECT date::date::timestamp AS window_start, vault_id, ${temperature_measures}
FROM (${topic_decode_stream})
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY window_start, vault_id
