WITH RECURSIVE
-- include: principals
, issued AS (
    SELECT server_name, database_id, object_id, g.principal_id AS grantee, g.permission_name,
           g.action AS state
    FROM object_catalog, unnest(grant_log) u(g)
    QUALIFY rank() OVER (
        PARTITION BY server_name, database_id, object_id, grantee, g.permission_name
        ORDER BY g.seq DESC NULLS LAST) = 1
), held AS (
    SELECT server_name, database_id, object_id, g.grantee_principal_id AS grantee,
           g.permission_name, g.state_desc AS state
    FROM object_catalog, unnest(permissions) u(g) WHERE g.minor_id = 0
), states AS (
    FROM issued
    UNION ALL
    FROM held ANTI JOIN issued USING (server_name, database_id, object_id, grantee, permission_name)
), reached AS (
    SELECT server_name, database_id, principal_id, principal_id AS grantee
    FROM principals WHERE type IN ('S', 'U', 'G') AND principal_id IS NOT NULL
    UNION
    SELECT server_name, database_id, principal_id, role_principal_id
    FROM reached JOIN links USING (server_name, database_id) WHERE member_principal_id = grantee
)
SELECT server_name, database_id, object_id, principal_id, permission_name,
       count(DISTINCT grantee) FILTER (state <> 'DENY') AS granted_by,
       count(DISTINCT grantee) FILTER (state = 'DENY') AS denied_by, denied_by = 0 AS allowed
FROM states
JOIN (FROM reached UNION SELECT * REPLACE (0 AS grantee) FROM reached)
    USING (server_name, database_id, grantee)
WHERE state IN ('GRANT', 'GRANT_WITH_GRANT_OPTION', 'DENY') AND permission_name IS NOT NULL
GROUP BY server_name, database_id, object_id, principal_id, permission_name
