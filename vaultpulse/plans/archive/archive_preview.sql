SELECT (row_number() OVER ())::int AS row_no, *
FROM (
    SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours, s194_temperature_celsius
    FROM smart_archive
    ORDER BY ALL NULLS LAST
    LIMIT 5
)
