WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS body FROM lines WHERE body <> ''
), windows AS (
    SELECT
        doc_id,
        number AS first_line,
        lead(number, 2) OVER in_order AS last_line,
        [body, lead(body) OVER in_order, lead(body, 2) OVER in_order] AS bodies
    FROM filled
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bodies ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS goes FROM later
), rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
        count(*) AS n_lines,
        count(goes) AS n_removed
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT
    doc_id,
    coalesce(rebuilt.text, documents.text) AS text,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
