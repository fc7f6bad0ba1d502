WITH
-- include: index_partitions
,
-- include: named_index_columns
, lowered AS (
    SELECT DISTINCT *, [lower(c) FOR c IN filter_cols IF c IS NOT NULL] AS filtered FROM trace_rows
), demand AS (
    SELECT server_name, database_id, object_id,
           [c FOR c, place IN filtered IF list_position(filtered, c) = place] AS key_columns,
           flatten(list([lower(c) FOR c IN select_cols])) AS selected, count(*) AS statements,
           coalesce(sum(duration), 0)::BIGINT AS total_duration
    FROM lowered WHERE len(filtered) > 0 GROUP BY ALL
), served AS (
    SELECT server_name, database_id, object_id, key_columns
    FROM demand
    JOIN numbered_indexes USING (server_name, database_id, object_id)
    JOIN named_index_columns c USING (index_number)
    WHERE key_ordinal BETWEEN 1 AND len(key_columns)
    GROUP BY server_name, database_id, object_id, key_columns, index_number
    HAVING list_sort(list(DISTINCT lower(c.name))) = list_sort(key_columns)
)
SELECT server_name, database_id, object_id, key_columns, name AS table_name,
       list_sort([c FOR c IN list_distinct(selected) IF NOT list_contains(key_columns, c)])
           AS include_columns,
       statements, total_duration,
       rank() OVER (PARTITION BY server_name ORDER BY total_duration DESC) AS advice_rank
FROM demand
JOIN object_catalog USING (server_name, database_id, object_id)
ANTI JOIN served USING (server_name, database_id, object_id, key_columns)
WHERE type = 'U'
