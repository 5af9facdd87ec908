WITH vaults AS (
    SELECT vault_id,
           count(DISTINCT serial_number) AS n_disks,
           count(DISTINCT serial_number) FILTER (failure = 1) AS n_failed,
           n_failed / n_disks AS failed_share,
           1.96 * 1.96 / n_disks AS slack,
           (failed_share + slack / 2 - sqrt(slack * failed_share * (1 - failed_share) + slack * slack / 4))
               / (1 + slack) AS least_share
    FROM disk_readings
    WHERE vault_id IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY vault_id
    HAVING n_failed > 0
)
SELECT (row_number() OVER (ORDER BY least_share DESC, vault_id))::int AS rank, * EXCLUDE (slack)
FROM vaults
QUALIFY rank <= 10
