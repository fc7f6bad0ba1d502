WITH
-- include: event_catalog
SELECT o.server_name, p.name AS package_name, m.name AS module_name, o.name AS object_name,
       o.object_type, o.description, coalesce(o.capabilities % 2 = 0, true) AS is_public
FROM offered o
JOIN packages p ON p.server_name = o.server_name AND p.guid = o.package_guid
LEFT JOIN loaded_modules m ON m.server_name = p.server_name AND m.base_address = p.module_address
