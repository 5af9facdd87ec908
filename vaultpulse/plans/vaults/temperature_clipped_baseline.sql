WITH RECURSIVE passes AS (
    SELECT vault_id, s194_temperature_celsius::hugeint AS degrees, 0 AS pass_no
    FROM disk_readings
    WHERE vault_id IS NOT NULL AND s194_temperature_celsius IS NOT NULL
    UNION ALL
    SELECT vault_id, degrees, pass_no + 1
    FROM (
        SELECT *,
               count(*) OVER vault AS n,
               sum(degrees) OVER vault AS total,
               n * degrees - total AS distance,
               distance * distance * (n - 1) <= 9 * n * (n * sum(degrees * degrees) OVER vault - total * total) AS stays
        FROM passes
        WINDOW vault AS (PARTITION BY vault_id)
    )
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY vault_id)
)
SELECT vault_id,
       max(count(*)) OVER (PARTITION BY vault_id) AS n_values,
       count(*) AS n_kept,
       pass_no AS n_rounds,
       avg(degrees) AS mean_s194,
       stddev_samp(degrees) AS stddev_s194,
       min(degrees)::int AS min_s194,
       max(degrees)::int AS max_s194
FROM passes
GROUP BY vault_id, pass_no
QUALIFY pass_no = max(pass_no) OVER (PARTITION BY vault_id)
