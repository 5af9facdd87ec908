WITH both_tables AS (
    SELECT model, serial_number, date, failure FROM smart_archive
    UNION ALL
    SELECT model, serial_number, date::date, failure FROM (${utc_readings})
)
SELECT model,
       count(DISTINCT serial_number) AS n_disks,
       count(DISTINCT (serial_number, date)) AS disk_days,
       count(DISTINCT serial_number) FILTER (failure = 1) AS failed_disks,
       100 * 365 * failed_disks / disk_days AS annual_failure_pct
FROM both_tables
WHERE date IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
GROUP BY model
