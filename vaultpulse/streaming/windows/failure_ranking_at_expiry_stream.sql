SELECT window_start,
       closed_ts,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, vault_id))::int AS rank,
       vault_id,
       count(*) AS failures,
       ${failed_disks}
FROM (${readings_of_closed_days})
WHERE in_time AND failure = 1 AND vault_id IS NOT NULL
GROUP BY window_start, closed_ts, vault_id
QUALIFY rank <= 10
