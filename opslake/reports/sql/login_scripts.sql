WITH
-- include: principals
SELECT server_name, name AS login_name,
       'CREATE LOGIN ' || quoted
       || if(type = 'S',
             concat(' WITH PASSWORD = 0x', hex(password_hash), ' HASHED, SID = 0x', hex(sid), ','),
             ' FROM WINDOWS WITH')
       || ' DEFAULT_DATABASE = [' || default_database_name || ']'
       || if(type = 'S',
             concat(', CHECK_POLICY = ' || MAP {1: 'ON', 0: 'OFF'}[is_policy_checked],
                    ', CHECK_EXPIRATION = ' || MAP {1: 'ON', 0: 'OFF'}[is_expiration_checked]), '')
       || CASE WHEN denylogin = 1 THEN '; DENY CONNECT SQL TO ' || quoted
               WHEN hasaccess = 0 THEN '; REVOKE CONNECT SQL TO ' || quoted ELSE '' END
       || if(is_disabled = 1, '; ALTER LOGIN ' || quoted || ' DISABLE', '') AS script
FROM (SELECT *, '[' || replace(name, ']', ']]') || ']' AS quoted FROM logins)
WHERE type IN ('S', 'G', 'U') AND lower(name) <> 'sa'
