WITH RECURSIVE
-- include: principals
, names AS (
    SELECT server_name, database_id, principal_id, min(name) AS name FROM principals GROUP BY ALL
), known_links AS (
    SELECT l.*, r.name AS role_name, m.name AS member_name
    FROM links l
    JOIN names r USING (server_name, database_id)
    JOIN names m USING (server_name, database_id)
    WHERE r.principal_id = l.role_principal_id AND m.principal_id = l.member_principal_id
), paths AS (
    SELECT *, 1 AS depth, count(*) OVER (PARTITION BY server_name, database_id) AS longest
    FROM known_links
    UNION
    SELECT p.server_name, p.database_id, p.role_principal_id, l.member_principal_id, p.role_name,
           l.member_name, p.depth + 1, p.longest
    FROM paths p JOIN known_links l USING (server_name, database_id)
    WHERE l.role_principal_id = p.member_principal_id AND p.depth < p.longest
)
SELECT * EXCLUDE (depth, longest), min(depth) AS depth
FROM paths WHERE role_principal_id <> member_principal_id
GROUP BY ALL
