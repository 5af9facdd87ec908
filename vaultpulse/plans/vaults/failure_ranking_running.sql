SELECT as_of_day,
       (row_number() OVER (PARTITION BY as_of_day ORDER BY count(*) DESC, vault_id))::int AS rank,
       vault_id,
       count(*) AS failures,
       count(*) FILTER (date::date = as_of_day) AS day_failures
FROM (SELECT DISTINCT date::date AS as_of_day FROM (${utc_readings}))
JOIN (${failed_readings}) ON date::date <= as_of_day
GROUP BY as_of_day, vault_id
QUALIFY rank <= 10
