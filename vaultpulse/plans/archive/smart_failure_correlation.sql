WITH numbers AS (SELECT failure, COLUMNS('^s[0-9].*')::double FROM smart_archive WHERE failure IN (0, 1)),
cells AS (
    SELECT *, amount - min(amount) OVER (PARTITION BY attribute) AS excess
    FROM numbers UNPIVOT (amount FOR attribute IN (COLUMNS(* EXCLUDE (failure))))
    WHERE isfinite(amount)
)
SELECT attribute,
       count(*) FILTER (failure = 1) AS n_failed,
       count(*) FILTER (failure = 0) AS n_sound,
       avg(amount) FILTER (failure = 1) AS mean_failed,
       avg(amount) FILTER (failure = 0) AS mean_sound,
       CASE WHEN min(amount) < max(amount) AND min(failure) < max(failure) THEN corr(excess, failure) END AS correlation
FROM (SELECT column_name AS attribute FROM (DESCRIBE smart_archive) OFFSET 5) LEFT JOIN cells USING (attribute)
GROUP BY attribute
