principals AS (
    SELECT server_name, database_id, d.name AS database_name, p.principal_id, p.name, p.type, p.sid
    FROM database_catalog d, unnest(d.principals) u(p) WHERE p IS NOT NULL
), links AS (
    SELECT server_name, database_id, unnest(role_members, max_depth := 2) FROM database_catalog
), logins AS (
    SELECT server_name, unnest(logins, max_depth := 2) FROM fleet_servers
), own_users AS (
    SELECT * FROM principals WHERE type = 'S' AND sid <> '\x00'::BLOB
)
