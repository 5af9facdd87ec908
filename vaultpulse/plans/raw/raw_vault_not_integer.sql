SELECT vault_id AS vault_text, count(*) AS n_rows, count(DISTINCT serial_number) AS n_disks
FROM (SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours FROM (${trimmed_raw}))
WHERE COLUMNS(*) IS NOT NULL AND vault_id != 'vault_id' AND NOT regexp_full_match(vault_id, '[+-]?[0-9]{1,9}')
GROUP BY vault_id
