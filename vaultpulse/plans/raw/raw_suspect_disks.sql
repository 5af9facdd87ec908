WITH readings AS (
    SELECT serial_number, nullif(regexp_extract(s9_power_on_hours, '^[+-]?[0-9]{1,9}(\.[0-9]+)?$'), '') AS hours
    FROM (${trimmed_raw})
    WHERE serial_number IS NOT NULL AND vault_id IS DISTINCT FROM 'vault_id'
)
SELECT serial_number,
       contains(serial_number, '-') AS has_dash,
       count(*) AS n_rows,
       count(*) FILTER (split_part(hours, '.', 1)::int < 1) AS n_low_hours,
       min(hours::double) AS min_hours,
       max(hours::double) AS max_hours
FROM readings
GROUP BY serial_number
HAVING has_dash OR n_low_hours > 0
