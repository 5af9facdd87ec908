SELECT * EXCLUDE (time_text) REPLACE (
           ${parsed_time} AS date,
           try_cast(failure AS int) AS failure,
           try_cast(vault_id AS int) AS vault_id,
           try_cast(s9_power_on_hours AS double) AS s9_power_on_hours,
           try_cast(regexp_extract(s194_temperature_celsius, '^([+-]?[0-9]{1,9})(\.0+)?$', 1) AS int)
               AS s194_temperature_celsius
       )
FROM (SELECT *, date AS time_text, s9_power_on_hours AS hours_text FROM (${trimmed_raw})) AS written
WHERE ${parsed_time} IS NOT NULL
  AND serial_number IS NOT NULL
  AND model IS NOT NULL
  AND regexp_full_match(written.failure, '[+-]?[0-9]{1,9}')
  AND regexp_full_match(written.vault_id, '[+-]?[0-9]{1,9}')
  AND regexp_full_match(written.s9_power_on_hours, '[+-]?[0-9]{1,9}(\.[0-9]+)?')
