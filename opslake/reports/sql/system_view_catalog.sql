SELECT server_name, database_id, object_id, name, type, type_desc
FROM object_catalog
WHERE starts_with(lower(name), 'dm') AND length(name) >= 3
