WITH marked AS (
    SELECT *, vault_id IS DISTINCT FROM lag(vault_id) OVER (PARTITION BY serial_number ORDER BY date, vault_id) AS moved
    FROM (${utc_readings})
    WHERE date IS NOT NULL AND serial_number IS NOT NULL AND vault_id IS NOT NULL
),
numbered AS (
    SELECT *, (sum(moved::int) OVER (PARTITION BY serial_number ORDER BY date, vault_id))::int AS stay_no FROM marked
)
SELECT serial_number,
       stay_no,
       vault_id,
       min(date) AS valid_from,
       max(date) AS last_ts,
       lead(min(date)) OVER (PARTITION BY serial_number ORDER BY stay_no) AS valid_to,
       count(*) AS n_readings,
       count(*) FILTER (failure = 1) > 0 AS failed
FROM numbered
GROUP BY serial_number, stay_no, vault_id
