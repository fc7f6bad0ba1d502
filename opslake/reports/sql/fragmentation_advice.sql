WITH
-- include: index_partitions
SELECT server_name, database_id, object_id, name AS object_name, i.index_id, i.name AS index_name,
       p.partition_number, p.avg_fragmentation_in_percent,
       CASE WHEN isnan(p.avg_fragmentation_in_percent) THEN 'NONE'
            WHEN p.avg_fragmentation_in_percent > 30 THEN 'REBUILD'
            WHEN p.avg_fragmentation_in_percent > 5 THEN 'REORGANIZE' ELSE 'NONE' END AS advice
FROM index_partitions
