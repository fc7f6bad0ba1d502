WITH
-- include: database_sets
, points AS (
    SELECT DISTINCT server_name, database_id, finished_at
    FROM database_sets WHERE is_copy_only = 0 AND finished_at <= '2025-03-16'
    QUALIFY finished_at >= min(finished_at) FILTER (kind = 'FULL')
        OVER (PARTITION BY server_name, database_id)
), gaps AS (
    SELECT *, date_sub('second', lag(finished_at) OVER (
        PARTITION BY server_name, database_id ORDER BY finished_at), finished_at) AS gap
    FROM points
)
SELECT server_name, database_id, name AS database_name, count(finished_at) AS recovery_points,
       max(finished_at) AS last_point,
       date_sub('second', last_point, TIMESTAMP '2025-03-16') AS exposure_seconds,
       greatest(max(gap), exposure_seconds) AS longest_gap_seconds
FROM database_catalog LEFT JOIN gaps USING (server_name, database_id)
WHERE database_id > 4
GROUP BY server_name, database_id, name
