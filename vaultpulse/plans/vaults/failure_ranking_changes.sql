WITH ranked AS (
    SELECT date::date AS event_day,
           vault_id,
           count(*) AS failures,
           (row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, vault_id))::int AS rank
    FROM (${failed_readings})
    GROUP BY event_day, vault_id
    QUALIFY rank <= 10
),
islands AS (
    SELECT *, event_day - (row_number() OVER (PARTITION BY vault_id ORDER BY event_day))::int AS island FROM ranked
),
today AS (SELECT *, row_number() OVER (PARTITION BY vault_id, island ORDER BY event_day) AS streak FROM islands),
yesterday AS (SELECT event_day + 1 AS event_day, vault_id, rank AS previous_rank FROM ranked)
SELECT event_day,
       vault_id,
       rank,
       previous_rank,
       failures,
       CASE WHEN previous_rank IS NULL THEN 'entered'
            WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up'
            WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement,
       coalesce(streak, 0)::int AS streak_days
FROM today FULL JOIN yesterday USING (event_day, vault_id)
WHERE event_day IN (SELECT date::date FROM (${utc_readings}))
