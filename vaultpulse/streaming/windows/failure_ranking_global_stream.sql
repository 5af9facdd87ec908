SELECT (row_number() OVER (ORDER BY count(*) DESC, vault_id))::int AS rank,
       vault_id,
       count(*) AS failures,
       ${failed_disks}
FROM (${failed_readings})
GROUP BY vault_id
QUALIFY rank <= 10
