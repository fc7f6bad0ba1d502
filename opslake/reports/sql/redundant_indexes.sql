WITH
-- include: index_partitions
, keyed AS (
    SELECT server_name, database_id, object_id, name AS table_name, i.index_id,
           i.name AS index_name, i.usage.user_updates,
           [c.column_id FOR c IN list_sort([{'place': c.key_ordinal, 'column_id': c.column_id}
               FOR c IN i.index_columns IF c.key_ordinal > 0 AND c.column_id IS NOT NULL])] AS key,
           list_distinct([c.column_id FOR c IN i.index_columns]) AS held
    FROM object_indexes WHERE type = 'U'
)
SELECT server_name, database_id, object_id, x.table_name, x.index_id, x.index_name,
       min(wider.index_id) AS covered_by_index_id, x.user_updates AS user_writes
FROM (SELECT *, row_number() OVER () AS entry FROM keyed) x
JOIN keyed wider USING (server_name, database_id, object_id)
WHERE x.index_id > 1 AND len(x.key) > 0 AND wider.key[:len(x.key)] = x.key
    AND wider.index_id <> x.index_id
    AND (wider.index_id = 1 OR list_has_all(wider.held, x.held))
    AND (wider.index_id < x.index_id OR len(wider.key) + len(wider.held) > len(x.key) + len(x.held))
    AND NOT EXISTS (
        FROM table_statistics s
        WHERE (s.server_name, s.database_id, s.object_id)
                = (x.server_name, x.database_id, x.object_id)
            AND list_contains([f.index_id FOR f IN s.index_flags IF f.is_unique = 1], x.index_id))
GROUP BY server_name, database_id, object_id, x.table_name, x.index_id, x.index_name,
         x.user_updates, x.entry
