WITH
-- include: index_partitions
,
-- include: named_index_columns
, listings AS (
    SELECT index_number,
           string_agg(name, ', ' ORDER BY key_ordinal, column_id)
               FILTER (key_ordinal > 0) AS key_columns,
           string_agg(name, ', ' ORDER BY column_id) FILTER (key_ordinal = 0) AS included_columns
    FROM (SELECT * EXCLUDE (name), min(name) AS name FROM named_index_columns GROUP BY ALL)
    GROUP BY index_number
)
SELECT server_name, database_id, object_id, name AS object_name, i.index_id, i.name AS index_name,
       key_columns, included_columns
FROM numbered_indexes LEFT JOIN listings USING (index_number)
WHERE i.index_id > 0
