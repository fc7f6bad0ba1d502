WITH
-- include: index_partitions
SELECT server_name, database_id, object_id, name AS table_name, sum(p.row_count)::BIGINT AS records
FROM index_partitions WHERE i.index_id IN (0, 1)
GROUP BY ALL HAVING records = 0
