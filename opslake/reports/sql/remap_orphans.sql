WITH
-- include: principals
, orphans AS (
    SELECT *, (SELECT list(DISTINCT l.sid) FROM logins l
               WHERE l.server_name = o.server_name AND l.type = 'S'
                   AND lower(l.name) = lower(o.name) AND l.sid IS NOT NULL) AS candidates
    FROM (FROM own_users ANTI JOIN logins USING (server_name, sid)) o
)
SELECT server_name, database_id, principal_id, name AS user_name,
       CASE WHEN len(candidates) = 1 THEN 'remapped' WHEN len(candidates) > 1 THEN 'ambiguous'
            ELSE 'no_login' END AS outcome,
       '0x' || hex(sid) AS old_sid,
       '0x' || hex(if(outcome = 'remapped', candidates[1], sid)) AS new_sid
FROM orphans
