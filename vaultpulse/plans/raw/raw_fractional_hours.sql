SELECT date::date AS date,
       serial_number,
       model,
       vault_id,
       s9_power_on_hours,
       s9_power_on_hours - trunc(s9_power_on_hours) AS fraction
FROM (${valid_raw})
WHERE regexp_matches(hours_text, '\.[0-9]*[1-9]')
