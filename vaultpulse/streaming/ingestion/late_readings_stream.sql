SELECT reading_id,
       vault_id,
       date,
       date::date::timestamp AS window_start,
       seen_until,
       (epoch_us(seen_until) - epoch_us(window_start + INTERVAL 1 DAY)) / 1e6 AS late_by_s
FROM (${readings_with_clock})
WHERE late_by_s >= 0
