WITH
-- include: index_partitions
, seen AS (
    SELECT server_name, database_id, captured_at, l.*,
           l.resource_type IS NOT DISTINCT FROM 'OBJECT' AS is_whole
    FROM (SELECT *, unnest(locks) AS l FROM (SELECT DISTINCT * FROM session_samples))
    WHERE l IS NOT NULL
), lockable AS (
    SELECT server_name, database_id, p.hobt_id AS entity_id, false AS is_whole, object_id,
           name AS object_name
    FROM index_partitions
    UNION
    SELECT server_name, database_id, object_id, true, object_id, name FROM object_catalog
)
SELECT server_name, database_id, object_id, object_name, request_mode,
       count(*) FILTER (request_status = 'GRANT') AS locks_held,
       count(*) FILTER (request_status = 'WAIT') AS locks_awaited,
       count(DISTINCT captured_at) FILTER (request_status = 'WAIT') AS contended_captures
FROM seen LEFT JOIN lockable USING (server_name, database_id, entity_id, is_whole)
GROUP BY ALL
