SELECT reading_id,
       ingest_ts,
       concat_ws(
           ',',
           if(date IS NULL, 'date', NULL),
           if(serial_number IS NULL, 'serial_number', NULL),
           if(model IS NULL, 'model', NULL),
           if(failure IN (0, 1), NULL, 'failure'),
           if(vault_id IS NULL, 'vault_id', NULL),
           if(isfinite(s9_power_on_hours), NULL, 's9_power_on_hours')
       ) AS violations,
       len(string_split(violations, ','))::int AS n_violations
FROM (${utc_readings})
WHERE violations != ''
