WITH split AS (
    SELECT post_id, [trim(part, ' ') FOR part IN string_split(body, ',')] AS parts, parts[1] AS time_text
    FROM listener_posts
),
judged AS (
    SELECT *,
           CASE WHEN len(parts) IS DISTINCT FROM 39 THEN 'bad_shape'
                WHEN parts[5] = 'vault_id' THEN 'header'
                WHEN list_contains(parts[1:5], '') OR parts[13] = '' THEN 'missing'
                WHEN ${parsed_time} IS NULL THEN 'bad_date'
                WHEN NOT regexp_full_match(parts[4], '[+-]?[0-9]{1,9}')
                     OR NOT regexp_full_match(parts[5], '[+-]?[0-9]{1,9}')
                     OR NOT regexp_full_match(parts[13], '[+-]?[0-9]{1,9}(\.[0-9]+)?') THEN 'bad_number'
                ELSE 'ok' END AS status,
           if(status = 'ok', parts, NULL) AS sound
    FROM split
)
SELECT post_id,
       status,
       sound[1][:23]::timestamp AS date,
       sound[2] AS serial_number,
       sound[3] AS model,
       sound[4]::int AS failure,
       sound[5]::int AS vault_id,
       sound[13]::float AS s9_power_on_hours,
       try_cast(regexp_extract(sound[26], '^([+-]?[0-9]{1,9})(\.0+)?$', 1) AS int) AS s194_temperature_celsius
FROM judged
