WITH readings AS (SELECT * FROM (${valid_raw}) WHERE failure = 1)
SELECT window_size,
       window_start,
       (row_number() OVER (PARTITION BY window_size, window_start ORDER BY count(*) DESC, vault_id))::int AS rank,
       vault_id,
       count(*) AS failures,
       ${failed_disks}
FROM (${in_long_windows})
GROUP BY window_size, window_start, vault_id
QUALIFY rank <= 10
