WITH
-- include: event_catalog
SELECT o.server_name, p.name AS package_name, o.name AS event_name, c.name AS event_field,
       c.type_name AS field_type, c.column_type
FROM offered o
JOIN packages p ON p.server_name = o.server_name AND p.guid = o.package_guid
JOIN event_columns c ON c.server_name = o.server_name AND c.object_name = o.name
WHERE o.object_type = 'event'
