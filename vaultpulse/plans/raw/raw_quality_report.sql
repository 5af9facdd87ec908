WITH six AS (SELECT date, serial_number, model, failure, vault_id, s9_power_on_hours AS hours FROM (${trimmed_raw})),
staged AS (
    SELECT 'before' AS in_stage, * FROM six
    UNION ALL
    SELECT 'after', * FROM six WHERE COLUMNS(*) IS NOT NULL AND vault_id != 'vault_id'
),
parted AS (
    SELECT *, regexp_extract(hours, '^([+-]?[0-9]{1,9})(\.[0-9]+)?$', ['whole', 'fraction']) AS parts FROM staged
)
SELECT stage,
       count(in_stage) AS n_rows,
       6 * count(in_stage) AS n_cells,
       count(in_stage) - count(date) AS missing_date,
       count(in_stage) - count(serial_number) AS missing_serial_number,
       count(in_stage) - count(model) AS missing_model,
       count(in_stage) - count(failure) AS missing_failure,
       count(in_stage) - count(vault_id) AS missing_vault_id,
       count(in_stage) - count(hours) AS missing_hours,
       count(*) FILTER (vault_id = 'vault_id') AS header_rows,
       count(*) FILTER (contains(serial_number, '-')) AS dash_serials,
       count(*) FILTER (NOT regexp_full_match(vault_id, '[+-]?[0-9]{1,9}')) AS vault_not_integer,
       count(*) FILTER (try_cast(parts.whole AS int) < 1) AS low_hours,
       count(*) FILTER (regexp_matches(parts.fraction, '[1-9]')) AS fractional_hours
FROM (VALUES ('before'), ('after')) AS stages(stage) LEFT JOIN parted ON stage = in_stage
GROUP BY stage
