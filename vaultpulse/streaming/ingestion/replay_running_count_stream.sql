SELECT date,
       count(*) AS n_tuples,
       (sum(count(*)) OVER (ORDER BY date))::bigint AS tuples_so_far,
       date - min(date) OVER () AS replay_s
FROM smart_archive
WHERE date IS NOT NULL
GROUP BY date
