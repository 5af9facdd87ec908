SELECT date::date::timestamp AS window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, vault_id))::int AS rank,
       vault_id,
       count(*) AS failures,
       ${failed_disks}
FROM (${failed_readings})
GROUP BY window_start, vault_id
QUALIFY rank <= 10
