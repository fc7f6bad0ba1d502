WITH
-- include: last_statements
,
-- include: index_partitions
SELECT w.server_name, w.captured_at, d.name AS database_name, w.session_id AS request_session_id,
       w.blocking_session_id, o.name AS blocked_object_name, w.awaited.resource_type,
       w.awaited.request_mode, w.text AS requesting_text, b.text AS blocking_text
FROM (SELECT *, unnest(locks) AS awaited FROM last_statements) w
JOIN database_catalog d ON d.server_name = w.server_name AND d.database_id = w.database_id
JOIN index_partitions o ON o.server_name = w.server_name AND o.database_id = w.database_id
    AND o.p.hobt_id = w.awaited.entity_id
JOIN last_statements b ON b.server_name = w.server_name AND b.captured_at = w.captured_at
    AND b.session_id = w.blocking_session_id
WHERE w.awaited.lock_owner_address = w.resource_address
