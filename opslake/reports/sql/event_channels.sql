WITH
-- include: event_catalog
, decoded AS (
    SELECT c.*, m.map_value, m.object_package_guid = c.type_package_guid AS from_own_package
    FROM event_columns c
    JOIN maps m ON m.server_name = c.server_name AND m.name = c.type_name
        AND m.map_key::VARCHAR = c.column_value
)
SELECT o.server_name, p.name AS package_name, o.name AS event_name, k.map_value AS keyword,
       c.map_value AS channel, o.description
FROM offered o
JOIN packages p ON p.server_name = o.server_name AND p.guid = o.package_guid
JOIN decoded c ON c.server_name = o.server_name AND c.object_name = o.name AND c.name = 'CHANNEL'
LEFT JOIN decoded k ON k.server_name = o.server_name AND k.object_name = o.name
    AND k.name = 'KEYWORD' AND k.object_package_guid = o.package_guid AND k.from_own_package
WHERE o.object_type = 'event'
