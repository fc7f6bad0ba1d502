WITH growths AS (
    SELECT server_name, database_id, count(*) AS growths,
           sum(CASE WHEN integer_data > 131072 THEN 16
                    WHEN integer_data > 8192 THEN 8 ELSE 4 END) AS added
    FROM (SELECT DISTINCT * FROM trace_rows)
    WHERE event_class = 93 AND integer_data > 0 GROUP BY ALL
), logs AS (
    SELECT *, coalesce(flatten([f.segments FOR f IN files IF f.kind = 'LOG']), []) AS statuses
    FROM database_catalog
)
SELECT server_name, database_id, name AS database_name, list_count(statuses) AS segments,
       len([s FOR s IN statuses IF s = 2]) AS active_segments, coalesce(growths, 0) AS growth_count,
       coalesce(added, 0)::BIGINT AS implied_segments
FROM logs LEFT JOIN growths USING (server_name, database_id)
