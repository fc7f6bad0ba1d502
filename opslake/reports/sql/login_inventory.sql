WITH
-- include: principals
SELECT server_name, name AS login_name, type_desc AS account_type, is_disabled,
       '0x' || hex(sid) AS sid,
       (SELECT count(DISTINCT database_id) FROM principals p
        WHERE p.server_name = l.server_name AND p.sid = l.sid) AS mapped_databases
FROM logins l WHERE type IN ('U', 'S', 'G')
