WITH
-- include: index_partitions
SELECT server_name, database_id, d.name AS database_name, object_id, o.name AS object_name,
       i.index_id, i.name AS index_name, i.usage.user_seeks, i.usage.user_scans,
       i.usage.user_lookups,
       i.usage.user_seeks + i.usage.user_scans + i.usage.user_lookups AS user_reads,
       i.usage.user_updates AS user_writes, i.usage.last_user_scan, i.usage.last_user_update
FROM object_indexes o LEFT JOIN database_catalog d USING (server_name, database_id)
WHERE o.type = 'U' AND database_id > 4 AND i.index_id > 0 AND i.usage IS NOT NULL
