WITH disks AS (
    SELECT model,
           min(date) FILTER (failure = 1) AS failed_on,
           (coalesce(failed_on, max(date)) - min(date) + 1)::int AS n_days
    FROM smart_archive
    WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
    GROUP BY model, serial_number
),
steps AS (
    SELECT model,
           n_days,
           (sum(count(*)) OVER (PARTITION BY model ORDER BY n_days DESC))::bigint AS n_at_risk,
           count(failed_on) AS n_failed,
           count(*) - count(failed_on) AS n_censored
    FROM disks
    GROUP BY model, n_days
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY model ORDER BY n_days) AS survival
FROM steps
