WITH stepped AS (
    SELECT lower(fname) AS value,
           ceil(200 * count(*) OVER (ORDER BY value) / count(*) OVER ())::INT AS step
    FROM people WHERE fname IS NOT NULL
)
SELECT step, range_hi_key, count(*) FILTER (value = range_hi_key) AS eq_rows,
       count(*) FILTER (value < range_hi_key) AS range_rows,
       count(DISTINCT value) - 1 AS distinct_range_rows
FROM (SELECT *, max(value) OVER (PARTITION BY step) AS range_hi_key FROM stepped)
GROUP BY ALL
