SELECT * FROM (${utc_readings}) WHERE failure = 1 AND date IS NOT NULL AND vault_id IS NOT NULL
