WITH
-- include: principals
, net_access AS (
-- include: net_access
), users AS (
    SELECT DISTINCT server_name, database_id, principal_id, lower(l.name) AS login
    FROM principals p JOIN logins l USING (server_name, sid) WHERE p.type IN ('S', 'U', 'G')
), statements AS (
    SELECT DISTINCT row_id, server_name, database_id, object_id, lower(login_name) AS login, start_time,
           upper(regexp_extract(regexp_replace(text_data, '^([\t-\r ]|--[^\r\n]*)*', ''), '^\w+'))
               AS permission_name
    FROM trace_rows WHERE event_class IN (10, 12, 41)
), used AS (
    SELECT server_name, database_id, object_id, principal_id, permission_name,
           count(*) AS times, max(start_time) AS last_used
    FROM statements JOIN users USING (server_name, database_id, login) GROUP BY ALL
)
SELECT server_name, database_id, object_id, principal_id, permission_name,
       coalesce(times, 0) AS uses, last_used,
       CASE WHEN times IS NULL THEN 'unused' WHEN allowed THEN 'needed' ELSE 'unexplained' END
           AS finding
FROM (FROM net_access WHERE allowed)
FULL JOIN used USING (server_name, database_id, object_id, principal_id, permission_name)
SEMI JOIN (FROM object_catalog WHERE type = 'U') USING (server_name, database_id, object_id)
WHERE principal_id <> 1 AND permission_name IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE')
