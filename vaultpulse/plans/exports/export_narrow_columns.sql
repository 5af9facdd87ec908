WITH lines AS (${split_export_lines}),
headers AS (
    SELECT file_name, fields AS names
    FROM lines
    WHERE is_header
      AND list_has_all(fields, ['date', 'serial_number', 'model', 'failure', 'vault_id', 's9_power_on_hours'])
)
SELECT file_name,
       line_no,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'serial_number')], '') AS serial_number,
       nullif(fields[list_position(names, 'model')], '') AS model,
       nullif(fields[list_position(names, 'failure')], '') AS failure,
       nullif(fields[list_position(names, 'vault_id')], '') AS vault_id,
       nullif(fields[list_position(names, 's9_power_on_hours')], '') AS s9_power_on_hours
FROM lines JOIN headers USING (file_name)
WHERE NOT is_header AND line_text != '' AND fields IS NOT NULL
