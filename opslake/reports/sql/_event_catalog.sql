packages AS (SELECT server_name, unnest(xe_packages, max_depth := 2) FROM fleet_servers),
loaded_modules AS (SELECT server_name, unnest(modules, max_depth := 2) FROM fleet_servers),
offered AS (SELECT server_name, unnest(xe_objects, max_depth := 2) FROM fleet_servers),
event_columns AS (SELECT server_name, unnest(xe_columns, max_depth := 2) FROM fleet_servers),
maps AS (SELECT server_name, unnest(xe_maps, max_depth := 2) FROM fleet_servers)
