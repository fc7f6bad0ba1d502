WITH
-- include: principals
SELECT server_name, database_id, database_name, principal_id, name AS user_name,
       '0x' || hex(sid) AS user_sid
FROM own_users ANTI JOIN logins USING (server_name, sid)
