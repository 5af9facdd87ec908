WITH sent AS (
    SELECT *,
           replace(array_to_string(fields, ', '), '''', '') AS body,
           [trim(field, ' ') FOR field IN string_split(body, ',')] AS received
    FROM (${split_export_lines})
    WHERE NOT is_header AND fields IS NOT NULL
)
SELECT file_name,
       line_no,
       len(fields)::int AS n_fields,
       len(received)::int AS n_wire_fields,
       len(regexp_extract_all(line_text, ''''))::int AS n_apostrophes,
       len([field FOR field IN fields IF field != trim(field, ' ')])::int AS n_padded
FROM sent
WHERE received != fields
