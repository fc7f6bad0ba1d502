WITH
-- include: event_catalog
SELECT p.server_name, p.name AS package_name, p.guid AS package_guid,
       p.description AS package_description, m.name AS module_name
FROM packages p
JOIN loaded_modules m ON m.server_name = p.server_name AND m.base_address = p.module_address
