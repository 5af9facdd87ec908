WITH split AS (
    SELECT *, [nullif(trim(part, ' '), '') FOR part IN ${csv_fields}] AS parts
    FROM (SELECT *, payload AS line_text FROM topic_messages)
)
SELECT partition_no,
       offset_no,
       timezone('UTC', ingest_ts) AS ingest_ts,
       ${parsed_time} AS date,
       parts[2] AS serial_number,
       parts[3] AS model,
       try_cast(regexp_extract(parts[4], '^[+-]?[0-9]{1,9}$') AS int) AS failure,
       try_cast(regexp_extract(parts[5], '^[+-]?[0-9]{1,9}$') AS int) AS vault_id,
       try_cast(regexp_extract(parts[6], '^[+-]?[0-9]{1,9}(\.[0-9]+)?$') AS float) AS s9_power_on_hours,
       try_cast(regexp_extract(parts[7], '^[+-]?[0-9]{1,9}$') AS int) AS s194_temperature_celsius
FROM (SELECT *, parts[1] AS time_text FROM split WHERE len(parts) = 7)
WHERE date IS NOT NULL
