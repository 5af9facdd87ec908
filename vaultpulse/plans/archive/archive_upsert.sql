WITH winners AS (
    SELECT v.date::date AS date, serial_number, model, failure, vault_id, s9_power_on_hours::float AS s9_power_on_hours
    FROM (${valid_raw}) AS v
    QUALIFY 1 = row_number() OVER (
        PARTITION BY v.date::date, serial_number
        ORDER BY v.date DESC, v.s9_power_on_hours DESC, failure DESC, vault_id DESC, model DESC
    )
)
SELECT *, 'updated' AS action FROM winners SEMI JOIN smart_archive USING (date, serial_number)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN smart_archive USING (date, serial_number)
UNION ALL
SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours, 'kept'
FROM smart_archive ANTI JOIN winners USING (date, serial_number)
