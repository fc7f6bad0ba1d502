WITH
-- include: principals
, grants AS (
    SELECT server_name, database_id, g.grantee_principal_id AS grantee, is_ms_shipped,
           g.permission_name, g.state_desc AS permission_state, type_desc AS object_type,
           name AS object_name, unnest(if(len(columns) > 0, columns, [NULL])) AS column_name
    FROM (SELECT *, [c.name FOR c IN table_columns IF c.column_id = g.minor_id] AS columns
          FROM object_catalog, unnest(permissions) u(g))
), users AS (
    SELECT p.server_name, p.database_id, p.principal_id,
           MAP {'S': p.name, 'U': l.name}[p.type] AS user_name,
           MAP {'S': 'SQL User', 'U': 'Windows User'}[p.type] AS user_type,
           p.name AS database_user_name
    FROM principals p LEFT JOIN logins l USING (server_name, sid)
), holders AS (
    SELECT *, principal_id AS grantee, NULL AS role FROM users WHERE user_type IS NOT NULL
    UNION ALL
    SELECT u.*, r.principal_id, r.name
    FROM users u
    JOIN links l ON l.server_name = u.server_name AND l.database_id = u.database_id
        AND l.member_principal_id = u.principal_id
    JOIN principals r ON r.server_name = l.server_name AND r.database_id = l.database_id
        AND r.principal_id = l.role_principal_id
)
SELECT * EXCLUDE (principal_id, grantee, is_ms_shipped)
FROM holders LEFT JOIN grants USING (server_name, database_id, grantee)
UNION
SELECT server_name, database_id, '{All Users}', '{All Users}', '{All Users}', name,
       permission_name, permission_state, object_type, object_name, column_name
FROM principals JOIN grants USING (server_name, database_id)
WHERE grantee = principal_id AND type = 'R' AND name = 'public' AND is_ms_shipped = 0
