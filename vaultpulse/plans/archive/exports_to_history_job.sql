WITH loaded AS (SELECT * REPLACE (line_no::varchar AS line_no) FROM (${export_bulk_load})),
chosen AS (
    WITH smart_raw AS (FROM loaded)
    SELECT file_name, line_no
    FROM (${valid_raw}) AS v
    QUALIFY 1 = row_number() OVER (
        PARTITION BY v.date::date, serial_number
        ORDER BY (v.date, v.s9_power_on_hours::float, failure, vault_id, model, file_name, line_no::bigint) DESC
    )
),
winners AS (
    WITH smart_raw AS (FROM loaded SEMI JOIN chosen USING (file_name, line_no))
    ${raw_typed_conversion}
)
FROM winners
UNION ALL
FROM smart_archive ANTI JOIN winners USING (date, serial_number)
