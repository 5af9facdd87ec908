WITH readings AS (SELECT * FROM (${utc_readings}) WHERE date IS NOT NULL AND vault_id BETWEEN 1000 AND 1020)
SELECT vault_id, as_of_day, count(*) FILTER (date::date = as_of_day) AS n_day_events, ${temperature_measures}
FROM (SELECT DISTINCT vault_id, date::date AS as_of_day FROM readings) JOIN readings USING (vault_id)
WHERE date::date <= as_of_day
GROUP BY vault_id, as_of_day
