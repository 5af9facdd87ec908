WITH readings AS (${failed_readings}),
peaks AS (
    SELECT window_size,
           window_start,
           vault_id,
           date::date AS peak_day,
           count(*) AS peak_failures,
           ${failed_disks},
           (sum(count(*)) OVER (PARTITION BY window_size, window_start, vault_id))::bigint AS window_failures
    FROM (${in_long_windows})
    WHERE window_size != '1d'
    GROUP BY window_size, window_start, vault_id, peak_day
    QUALIFY row_number() OVER (PARTITION BY window_size, window_start, vault_id ORDER BY count(*) DESC, peak_day) = 1
)
SELECT window_size,
       window_start,
       (row_number() OVER (PARTITION BY window_size, window_start ORDER BY peak_failures DESC, vault_id))::int AS rank,
       * EXCLUDE (window_size, window_start)
FROM peaks
QUALIFY rank <= 10
