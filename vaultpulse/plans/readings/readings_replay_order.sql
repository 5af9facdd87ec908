SELECT reading_id,
       row_number() OVER (ORDER BY date, serial_number NULLS LAST, reading_id) - 1 AS replay_no,
       date::date AS event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY date, serial_number NULLS LAST, reading_id) - 1 AS day_no,
       date,
       serial_number
FROM (${utc_readings})
WHERE date IS NOT NULL
