SELECT * EXCLUDE (guid, state), guid IS NOT NULL AS is_mirrored,
       is_mirrored AND lower(safety_level_desc) IS NOT DISTINCT FROM 'full' AS is_synchronous,
       is_mirrored AND lower(safety_level_desc) IS NOT DISTINCT FROM 'off' AS is_asynchronous,
       is_mirrored AND lower(state_desc) IS NOT DISTINCT FROM 'synchronized' AS is_synchronized
FROM (SELECT server_name, database_id, name AS database_name, mirroring.* FROM database_catalog)
WHERE state IS NOT NULL
