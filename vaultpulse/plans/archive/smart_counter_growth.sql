WITH dated AS (SELECT * FROM smart_archive WHERE date IS NOT NULL AND serial_number IS NOT NULL),
levels AS (
    SELECT serial_number,
           counter_name,
           date,
           max(amount) AS level,
           max(amount) > lag(max(amount)) OVER (PARTITION BY serial_number, counter_name ORDER BY date) AS rose
    FROM dated UNPIVOT (amount FOR counter_name IN (COLUMNS('^s(5|187|197|198)_')))
    GROUP BY serial_number, counter_name, date
),
failures AS (SELECT serial_number, min(date) AS failed_date FROM dated WHERE failure = 1 GROUP BY ALL)
SELECT serial_number,
       counter_name,
       arg_min(level, date) AS first_value,
       arg_max(level, date) AS last_value,
       (count(*) FILTER (rose))::int AS n_rises,
       min(date) FILTER (rose) AS first_rise_date,
       failed_date,
       (failed_date - first_rise_date)::int AS warning_days
FROM levels LEFT JOIN failures USING (serial_number)
GROUP BY serial_number, counter_name, failed_date
HAVING n_rises > 0
