WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY vault_id ORDER BY date) + INTERVAL 24 HOURS AS opens
    FROM (${failed_readings})
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vault_id ORDER BY date) AS burst_no FROM marked)
SELECT vault_id,
       min(date) AS start_ts,
       max(date) AS end_ts,
       count(*) AS failures,
       count(DISTINCT serial_number) AS n_disks,
       count(DISTINCT model) AS n_models
FROM numbered
GROUP BY vault_id, burst_no
