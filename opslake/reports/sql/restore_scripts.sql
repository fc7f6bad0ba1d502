WITH
-- include: restore_steps
, spelled AS (
    SELECT * REPLACE (coalesce(
        (SELECT arg_max(name, database_id) FROM database_catalog d
         WHERE d.server_name = s.server_name AND lower(d.name) = s.database_name),
        (SELECT arg_max(b.database_name, b.backup_set_id) FROM backup_sets b
         WHERE b.server_name = s.server_name AND lower(b.database_name) = s.database_name)
    ) AS database_name)
    FROM restore_steps s
)
SELECT server_name, database_name, step,
       'RESTORE ' || if(kind = 'LOG', 'LOG', 'DATABASE')
           || ' [' || replace(database_name, ']', ']]') || ']'
           || ' FROM DISK = N''' || replace(device, '''', '''''') || ''''
           || ' WITH FILE = ' || position || if(is_last, ', RECOVERY', ', NORECOVERY') AS statement
FROM spelled
