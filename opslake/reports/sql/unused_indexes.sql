WITH
-- include: index_partitions
, listed AS (
    SELECT server_name, database_id, object_id, name AS table_name, i.index_id,
           i.name AS index_name, i.usage
    FROM object_indexes WHERE type = 'U'
)
SELECT * EXCLUDE (usage)
FROM listed ANTI JOIN (FROM listed WHERE usage IS NOT NULL) used
    USING (server_name, database_id, object_id, index_id)
