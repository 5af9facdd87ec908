SELECT date::date AS date,
       serial_number,
       model,
       failure,
       vault_id,
       try_cast(regexp_extract(COLUMNS('^s[1-8]_.*'), '^([+-]?[0-9]{1,18})(\.0+)?$', 1) AS bigint) AS "\0",
       s9_power_on_hours::float AS s9_power_on_hours,
       try_cast(regexp_extract(COLUMNS('^s1(.|[78].|9[0-3])_.*'), '^([+-]?[0-9]{1,18})(\.0+)?$', 1) AS bigint) AS "\0",
       s194_temperature_celsius,
       try_cast(regexp_extract(COLUMNS('^s(19[5-9]|2[0-9]{2})_.*'), '^([+-]?[0-9]{1,18})(\.0+)?$', 1) AS bigint) AS "\0"
FROM (${valid_raw})
