SELECT server_name, database_id, object_id, name AS object_name
FROM object_catalog
WHERE type = 'P' AND is_ms_shipped = 0 AND NOT starts_with(lower(name), 'usp_')
