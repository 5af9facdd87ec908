SELECT date::date AS date, serial_number, model, failure != 0 AS failure, vault_id, s9_power_on_hours
FROM (${valid_raw})
