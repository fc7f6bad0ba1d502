WITH
-- include: principals
SELECT u.server_name AS primary_server, u.database_name AS primary_database,
       s.server_name AS secondary_server, s.name AS secondary_database, u.name AS user_name,
       '0x' || hex(u.sid) AS user_sid,
       CASE WHEN EXISTS (FROM logins l WHERE l.server_name = s.server_name AND l.type = 'S'
                             AND lower(l.name) = lower(u.name)) THEN 'remap'
            WHEN EXISTS (FROM logins l WHERE l.server_name = u.server_name AND l.sid = u.sid)
                THEN 'transfer_login'
            ELSE 'no_login' END AS remedy
FROM database_catalog s
JOIN own_users u ON lower(u.server_name) = lower(s.ship_secondary.primary_server)
    AND lower(u.database_name) = lower(s.ship_secondary.primary_database)
WHERE NOT EXISTS (FROM logins l WHERE l.server_name = s.server_name AND l.sid = u.sid)
