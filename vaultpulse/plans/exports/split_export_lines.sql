SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, ${csv_fields} AS fields
FROM export_lines
